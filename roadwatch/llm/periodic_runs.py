"""Runs: stretches of a text whose words repeat with a period, such as pasted lines or looping output.

Every run contains a Lyndon word (one smaller than all its proper endings) as long as its period,
and that is the longest Lyndon word at its place under the words' order or under the reverse order.
So the longest Lyndon word at every place, extended to both sides as far as the words agree, gives
all runs. The first phase of Baier's suffix sorter groups places by exactly these Lyndon words.

A run of 12 words or more consists of windows of 6 words that occur again in the text, so only the
stretches made of such windows are sorted; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.batches import portions
from roadwatch.llm.shingles import mix
from roadwatch.session import share_package

#: Shorter repetitions are no runs.
MIN_LENGTH = 12

BYTES_AT_ONCE = 4_000_000

_FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place of ``symbols``.

    Zeros separate sequences: no word contains one, and their own length is 0. The first symbol
    must be zero. Takes linear time.

    Places are grouped by the Lyndon word known to begin there, at first their symbol alone. From
    the largest group down, each place hands its word to the nearest place before it in a smaller
    group. A place that receives several moves up behind the larger ones, so a group is final
    when its turn comes.
    """
    n, order = len(symbols), np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    begins = np.flatnonzero(np.diff(ranked, prepend=-1))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, n)))
    group, places = group.tolist(), order.tolist()
    members = [places[a:b] for a, b in zip(begins.tolist(), [*begins[1:].tolist(), n])]
    length = [0] + [1] * (len(members) - 1)
    # Groups are a list linked in both directions, since new ones come to lie between others.
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above[-1] = -1
    done, before, found = bytearray(n), [0] * n, [0] * n
    g = len(members) - 1
    while g > 0:
        own, size = [i for i in members[g] if group[i] == g], length[g]
        for i in own:
            done[i], found[i] = 1, size
        moved, last, times = {}, 0, 0
        for i in own:
            j = i - 1
            while done[j]:
                j = before[j]
            before[i] = j
            if j == last:
                times += 1
            else:
                if group[last]:
                    moved.setdefault((times, group[last]), []).append(last)
                last, times = j, 1
        if group[last]:
            moved.setdefault((times, group[last]), []).append(last)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, upper = len(members), above[old]
            members.append(moved[times, old])
            length.append(length[old] + times * size)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for j in members[new]:
                group[j] = new
        g = below[g]
    return np.array(found, np.int64)


class Agreement:
    """How far two places of a sequence agree, forwards and backwards, for many pairs at once.

    Blocks of 1, 2, 4, ... symbols are numbered so that equal blocks have equal numbers.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        self.names = [symbols]
        while 2 << len(self.names) - 1 <= longest:
            step, old = 1 << len(self.names) - 1, self.names[-1]
            pairs = old[:-step] * (old.max() + 1) + old[step:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from ``a`` and ``b`` on, where ``a < b``."""
        return self._count(a, b, 1)

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols before ``a`` and ``b``, where ``a < b``."""
        return self._count(a, b, -1)

    def _count(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        # The largest block may fit more than once, every smaller one at most once.
        levels = [len(self.names) - 1] + list(range(len(self.names) - 1, -1, -1))
        for level in levels:
            names, step = self.names[level], 1 << level
            one, two = (x + total if way > 0 else x - total - step for x in (a, b))
            inside = (one >= 0) & (two < len(names))
            total[inside] += step * (names[one[inside]] == names[two[inside]])
        return total


def find_runs(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of at least ``min_length`` symbols and two periods, as rows of start, length and
    period in this order.

    ``symbols`` are positive; zeros separate sequences and the first and last symbol are zero.
    """
    apart = symbols == 0
    longest = int(np.diff(np.flatnonzero(apart)).max(initial=1))
    # Separators differ from each other here, so nothing agrees across them.
    agreement = Agreement(np.where(apart, symbols.max() + np.cumsum(apart), symbols), longest)
    found = []
    for ordered in (symbols, np.where(apart, 0, symbols.max() + 1 - symbols)):
        period = lyndon_lengths(ordered)
        at = np.flatnonzero(period)
        period = period[at]
        before = agreement.backwards(at, at + period)
        length = before + period + agreement.forwards(at, at + period)
        whole = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack([at - before, length, period], axis=1)[whole])
    # A run is found once for each of its Lyndon words.
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def repeated_places(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that its text holds more than once.

    ``owner`` numbers the text of each word. Different windows may rarely count as equal.
    """
    n = len(words) - width + 1
    if n < 2:
        return np.zeros(len(words), bool)
    hashes = mix(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rolled = hashes[:n]
    for k in range(1, width):
        rolled = mix(rolled) + hashes[k:k + n]
    inside = np.flatnonzero(owner[:n] == owner[width - 1:])
    keys = mix(rolled[inside]) ^ mix(owner[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = inside[np.union1d(order[1:][same], order[:-1][same])]
    change = np.zeros(len(words) + 1, np.int64)
    change[twice] += 1
    change[twice + width] -= 1
    return np.cumsum(change[:-1]) > 0


def runs_of_texts(words: np.ndarray, ends: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The text and the runs (start, length, period) of each run of several texts.

    ``words`` numbers the words of all texts; text i has those from ``ends[i]`` to ``ends[i + 1]``.
    """
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    places = np.flatnonzero(repeated_places(words, owner, -(-min_length // 2)))
    if not len(places):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    # A stretch begins behind a gap or with another text; a separator stands before each and at the end.
    fresh = np.flatnonzero((np.diff(places, prepend=-2) > 1) | (np.diff(owner[places], prepend=-1) > 0))
    _, symbols = np.unique(words[places], return_inverse=True)
    rows = find_runs(np.append(np.insert(symbols + 1, fresh, 0), 0), min_length)
    first = np.insert(places, fresh, -1)[rows[:, 0]]
    rows[:, 0] = first - ends[owner[first]]
    return owner[first], rows


def detect(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, the ``runs`` of each whole text and the text ``collapsed`` to their first periods.

    A run is a stretch of consecutive words, separated by ASCII white space, in which words one
    period apart are equal, with the smallest such period. It has at least ``min_length`` words
    and two periods, and can't be extended. Starts count words from 0. Runs are ordered by start,
    then period, and may overlap. A word is dropped from ``collapsed`` if it lies behind the first
    period of any run; the rest is joined by single spaces.

    Null, empty and blank texts have no runs and collapse to an empty text. Every row gives a row,
    repeated ones and those without an id too.
    """
    share_package(docs.sparkSession)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text", BYTES_AT_ONCE):
            cut = pc.ascii_split_whitespace(pc.fill_null(rows.column("text"), ""))
            words = cut.flatten()
            real = pc.not_equal(words, "")
            ends = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
            words = words.filter(real)
            owner, found = runs_of_texts(words.dictionary_encode().indices.to_numpy(), ends, min_length)
            change, begins = np.zeros(len(words) + 1, np.int64), ends[owner] + found[:, 0]
            np.add.at(change, begins + found[:, 2], 1)
            np.add.at(change, begins + found[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            kept_ends = np.append(0, np.cumsum(kept))[ends]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept))), " ")
            run_ends = np.searchsorted(owner, np.arange(len(rows) + 1))
            runs = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], fields=list(run_type))
            yield pa.record_batch([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), runs), texts],
                                  names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)
