"""Token ids of whole texts, encoding each different word once per worker.

A byte-level tokenizer never joins characters across a single space that stands between two
visible characters; the space belongs to the word behind it. So a text can be cut at such
spaces, each different word be encoded once, and the ids be strung together again. Texts with
other white space around a space are cut by a stricter pattern. The ids equal those of encoding
each text in one piece.

New words of Latin or Cyrillic letters go to the tokenizer's merge model many at a time, without
its slower search for where words end: the vocabulary has no token that could join two of them.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"

#: White space beside a space, at either end of a text too: such a text is cut by INNER_SPACE.
_UNEVEN = r"(?:^|[\s\x0B\x1C-\x1F\x{85}\pZ]) | (?:$|[\s\x0B\x1C-\x1F\x{85}\pZ])"
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Letters, then punctuation other than apostrophes; single line breaks may join several such.
_PLAIN = re.compile(r"""[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F\u0400-\u0481]+[!-&(-/:-@\[-`{-~]*
                        (?:\n[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F\u0400-\u0481]+[!-&(-/:-@\[-`{-~]*)*""", re.VERBOSE)

#: A token whose UTF-8 bytes could stand among plain words and reach over a place where the tokenizer cuts.
_REACHES_OVER = re.compile(rb"""[\n !-&(-/:-~\x80-\xBF\xC3-\xC9\xD0-\xD2]*
                                (?:[A-Za-z\x80-\xBF][!-&(-/:-@\[-`{-~]|[!-&(-/:-~\x80-\xBF][\n\ ]|\n[A-Za-z\xC3-\xC9\xD0-\xD2])
                                [\n !-&(-/:-~\x80-\xBF\xC3-\xC9\xD0-\xD2]*""", re.VERBOSE)

#: How byte-level vocabularies write each byte: visible characters as they are, others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = sorted({*range(256)} - {*_VISIBLE})
_BYTE_CHARS = "".join(chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256))

#: Words remembered per worker (about 150 bytes each); beyond it, rare ones are forgotten.
WORDS_KEPT = 800_000

#: New words are encoded in runs of so many, which is faster than one by one.
WORDS_AT_ONCE = 1000

#: Plain words given to the merge model as one text.
PLAIN_AT_ONCE = 100

#: Characters of text worked on at once, which bounds the memory for positions and ids.
CHARS_AT_ONCE = 6_000_000


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def largest_id(path: str) -> int:
    """The largest id in a tokenizer file's vocabulary."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab().values())


def _byte_chars(text: str) -> str:
    """The text's UTF-8 bytes as a byte-level vocabulary writes them."""
    return codecs.charmap_decode(text.encode(), "strict", _BYTE_CHARS)[0]


def _bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for; others are no such token and give none."""
    return bytes(b for b in map(_BYTE_CHARS.find, token) if b >= 0)


class WordEncoder:
    """Encodes Arrow arrays of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        #: Which ids begin with a space, written as U+0120 in byte-level vocabularies.
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        #: The merge model alone, if plain words come out of it as they do out of the whole tokenizer.
        self.merger = Tokenizer(self.tokenizer.model) if self._merges_alone(vocabulary, models.BPE, pre_tokenizers.ByteLevel) else None
        #: The number of each word known, with a space before it and without.
        self.known: dict[str, dict[str, int]] = {" ": {}, "": {}}
        #: The ids of all known words one after another, where each word's begin and end, and in how many runs of texts it was seen.
        self.table, self.ends, self.seen = np.zeros(1 << 16, np.uint32), np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int32)
        self.n_words = 0

    def _merges_alone(self, vocabulary: dict[str, int], merge_model: type, byte_level: type) -> bool:
        model, cutter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        if not isinstance(model, merge_model) or not isinstance(cutter, byte_level):
            return False
        if model.dropout or model.ignore_merges or self.tokenizer.normalizer or not cutter.use_regex:
            return False
        # Added tokens are found in the text before it is cut; no plain word may hold one.
        if any(_PLAIN.fullmatch("a" + t.content.strip("\n")) for t in self.tokenizer.get_added_tokens_decoder().values()):
            return False
        # Special tokens are in the vocabulary too, but merging never makes them.
        over = [token for token in vocabulary if _REACHES_OVER.fullmatch(_bytes(token))]
        return not any(len(model.tokenize(token)) == 1 for token in over)

    def _forget_rare(self) -> None:
        """Forget words seen in one run of texts only; what the others were seen so far counts half from now on."""
        kept, lengths = self.seen[:self.n_words] > 1, np.diff(self.ends[:self.n_words + 1])
        ids = self.table[:self.ends[self.n_words]][np.repeat(kept, lengths)]
        seen = self.seen[:self.n_words][kept] // 2
        numbers = np.where(kept, np.cumsum(kept) - 1, -1).tolist()
        self.known = {before: {w: numbers[i] for w, i in known.items() if numbers[i] >= 0} for before, known in self.known.items()}
        self.n_words = len(seen)
        self.table[:len(ids)], self.ends[1:len(seen) + 1] = ids, np.cumsum(lengths[kept])
        self.seen[:], self.seen[:len(seen)] = 0, seen

    def _keep(self, words: list[str], before: str, ids: np.ndarray, lengths: np.ndarray) -> None:
        n, start = self.n_words, int(self.ends[self.n_words])
        while start + len(ids) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        while n + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.seen = np.concatenate([self.seen, np.zeros_like(self.seen)])
        self.table[start:start + len(ids)] = ids
        self.ends[n + 1:n + 1 + len(words)] = start + np.cumsum(lengths)
        self.known[before].update(zip(words, range(n, n + len(words))))
        self.n_words += len(words)

    def _keep_rows(self, words: list[str], tokenizer, at_once: int, write=str) -> None:
        """Encode words with a space before each in rows, and keep those of rows in which each word begins with the one id that has a space."""
        parts = [words[i:i + at_once] for i in range(0, len(words), at_once)]
        step = 20_000 // at_once
        for some in (parts[i:i + step] for i in range(0, len(parts), step)):
            coded = tokenizer.encode_batch_fast([write(" " + " ".join(part)) for part in some], add_special_tokens=False)
            rows = [(part, np.array(row.ids, np.uint32)) for part, row in zip(some, coded)]
            rows = [(part, ids) for part, ids in rows if np.count_nonzero(self.opens[ids]) == len(part)]
            if rows:
                ids = np.concatenate([ids for _, ids in rows])
                self._keep([w for part, _ in rows for w in part], " ", ids, np.diff(np.flatnonzero(self.opens[ids]), append=len(ids)))

    def _numbers(self, words: np.ndarray, before: str) -> np.ndarray:
        """The number of each word, after encoding new ones; ``before`` is a space or nothing."""
        known = self.known[before]
        numbers = np.fromiter(map(known.get, words.tolist(), repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        new = words[missing].tolist()
        if before:
            if self.merger:
                self._keep_rows(list(filter(_PLAIN.fullmatch, new)), self.merger, PLAIN_AT_ONCE, _byte_chars)
            # Visible words encode alike in a row.
            self._keep_rows([w for w in new if w not in known and w.isprintable() and " " not in w and w], self.tokenizer, WORDS_AT_ONCE)
        single = list({w: None for w in new if w not in known})
        for start in range(0, len(single), 50_000):
            part = single[start:start + 50_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast([before + w for w in part], add_special_tokens=False)]
            self._keep(part, before, np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found]))
        numbers[missing] = list(map(known.__getitem__, new))
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and where each text's ids begin and end."""
        texts = pc.fill_null(texts, "")
        cut = pc.split_pattern(texts, " ")
        words, ends = cut.flatten(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        if uneven.any():
            counts, pieces, at = np.diff(ends), [], 0
            for i in np.flatnonzero(uneven):
                again = _INNER_SPACE.split(texts[i].as_py())
                pieces += [words.slice(at, ends[i] - at), pa.array(again, words.type)]
                at, counts[i] = ends[i + 1], len(again)
            words = pa.concat_arrays([*pieces, words.slice(at)])
            ends = np.concatenate([[0], np.cumsum(counts)])
        coded = words.dictionary_encode()
        different, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy().copy()
        # The first word of a text has no space before it, so it is a word of its own kind.
        first = ends[:-1]
        heads, head_codes = np.unique(codes[first], return_inverse=True)
        codes[first] = head_codes + len(different)
        if self.n_words > WORDS_KEPT:
            self._forget_rare()
        numbers = np.concatenate([self._numbers(different, " "), self._numbers(different[heads], "")])
        self.seen[numbers] += 1
        begins, size = self.ends[numbers], (self.ends[numbers + 1] - self.ends[numbers]).astype(np.int32)
        # CHARS_AT_ONCE keeps all positions within 32 bits.
        begins, size = begins.astype(np.int32)[codes], size[codes]
        until = np.append(np.int32(0), np.cumsum(size, dtype=np.int32))
        where = np.arange(until[-1], dtype=np.int32) + np.repeat(begins - until[:-1], size)
        return self.table[where], until[ends].astype(np.int64)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder that a worker keeps between tasks."""
    return WordEncoder(path)


def forget() -> None:
    """Free a worker's encoder, for tasks that need the memory for other work."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        pa.default_memory_pool().release_unused()


def encode_batches(batch: pa.RecordBatch, column: str, path: str):
    """Yield (rows, ids, ends) for runs of rows with a bounded amount of text each."""
    texts = batch.column(column)
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + CHARS_AT_ONCE, side="right")))
        ids, ends = encoder(path).encode(texts.slice(start, end - start))
        yield batch.slice(start, end - start), ids, ends
        start = end
