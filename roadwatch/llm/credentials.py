"""Credentials in texts, told apart from published examples by who else holds the same value.

A key that real people use appears at one owner; one that many owners have is an example copied
from a manual. So every candidate's value is hashed, and each hash is counted over the whole corpus
by distinct repositories and owners. Assignments to names like "password", access keys and long
hexadecimal strings are always reported. The formats of other services and long mixed strings are
also found in harmless texts, and are reported only if they look live.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.batches import portions
from roadwatch.session import join, run_dir, share_package

#: Reported wherever they occur: pattern, the group that holds the value, its least length.
ALWAYS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

#: Reported only where they look live: token formats of well-known services, and mixed strings.
IF_LIVE = {
    "github": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "slack": r"xox[abposr]-[A-Za-z0-9-]{20,}",
    "stripe": r"[rs]k_live_[A-Za-z0-9]{16,}",
    "google": r"AIza[A-Za-z0-9_-]{35}",
    "jwt": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END",
    "mixed": r"[A-Za-z0-9_-]{32,}",
}

#: Values of more owners are examples.
MOST_OWNERS = 2

#: A random value has at least so many bits a character, and none of these words.
LEAST_ENTROPY = 3.0
PLACEHOLDERS = ("example", "sample", "dummy", "changeme", "placeholder", "your", "xxxx", "1234567")

BYTES_AT_ONCE = 4_000_000

_ALWAYS = {kind: (re.compile(pattern, re.ASCII | re.IGNORECASE if kind == "assign" else 0), group, least)
           for kind, (pattern, group, least) in ALWAYS.items()}
_IF_LIVE = {kind: re.compile(pattern) for kind, pattern in IF_LIVE.items()}

#: Every text with a candidate matches this; most others don't, so they are passed over quickly.
_ANY = "|".join([r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]""", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}",
                 "_live_", "AIza", "eyJ", "xox[abposr]-", "PRIVATE KEY", IF_LIVE["mixed"].replace(",", "")])

_CANDIDATES = "array<struct<start: long, kind: int, end: long, value: binary, random: boolean>>"


def looks_random(value: str) -> bool:
    n, low = len(value), value.lower()
    entropy = -sum(k / n * log2(k / n) for k in Counter(value).values())
    return entropy >= LEAST_ENTROPY and not any(p in low for p in PLACEHOLDERS)


def candidates_of(text: str) -> list[dict]:
    """All candidates of a text by start, then kind. Places count code points; ``kind`` is the
    number of the kind in ``ALWAYS``, then ``IF_LIVE``."""
    found = []

    def add(kind: int, match: re.Match, value: str) -> None:
        found.append({"start": match.start(), "kind": kind, "end": match.end(), "value": sha256(value.encode()).digest()[:16],
                      "random": looks_random(value)})

    for kind, (pattern, group, least) in enumerate(_ALWAYS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                add(kind, match, match[group])
    # A place that one kind has taken isn't a candidate of a later one as well.
    taken = []
    for start, end in sorted((c["start"], c["end"]) for c in found):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    for kind, (name, pattern) in enumerate(_IF_LIVE.items(), len(_ALWAYS)):
        for match in pattern.finditer(text):
            before = bisect_right(taken, match.end() - 1, key=lambda t: t[0]) - 1
            free = before < 0 or taken[before][1] <= match.start()
            all_kinds = name != "mixed" or all(re.search(c, match[0]) for c in ("[a-z]", "[A-Z]", "[0-9]"))
            if free and all_kinds:
                add(kind, match, match[0])
                taken.insert(before + 1, [match.start(), match.end()])
    return sorted(found, key=lambda c: (c["start"], c["kind"]))


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """``doc_id`` and the ``secrets`` of each whole text, by start, then kind.

    A secret has its ``kind``, ``start`` and ``end`` (code points, end exclusive), a hash of its
    ``value``, the number of ``owners`` and ``repositories`` that hold the value, and whether it
    looks ``live``: random, and held by at most ``most_owners``. The columns ``owner`` and
    ``repository`` say where a row is from; null counts as one more owner. Null and empty texts
    have no secrets. Every row gives a row, repeated ones too.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "credentials")
    share_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary()),
                                    ("random", pa.bool_())]))
        for rows in portions(batches, "text", BYTES_AT_ONCE):
            texts = pc.fill_null(rows.column("text"), "")
            found = [candidates_of(t.as_py()) if hit else [] for t, hit in zip(texts, pc.match_substring_regex(texts, _ANY).to_pylist())]
            yield pa.record_batch([rows.column(c) for c in ("doc_id", "owner", "repository")] + [pa.array(found, kinds)],
                                  names=["doc_id", "owner", "repository", "found"])

    origin = [F.xxhash64(F.col(f"`{c}`")).alias(name) for c, name in ((owner, "owner"), (repository, "repository"))]
    found = docs.select(F.col("doc_id").cast("long"), "text", *origin).mapInArrow(
        run, f"doc_id long, owner long, repository long, found {_CANDIDATES}")
    # Row numbers only hold once they are written down.
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(join(folder, "candidates"))
    found = spark.read.parquet(join(folder, "candidates"))

    each = found.where(F.size("found") > 0).select("row", "doc_id", "owner", "repository", F.inline("found"))
    spread = each.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = F.col("random") & (F.col("owners") <= most_owners)
    names = F.array(*[F.lit(k) for k in [*ALWAYS, *IF_LIVE]])
    judged = each.join(spread, "value").withColumn("live", live).where(F.col("live") | (F.col("kind") < len(ALWAYS)))
    secrets = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "end", F.lower(F.hex("value")).alias("value"), "owners", "repositories", "live"))).alias("secrets"))
    named = F.transform("secrets", lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        s["owners"].alias("owners"), s["repositories"].alias("repositories"), s["live"].alias("live")))
    # Most rows have no candidate and skip the join.
    some = found.where(F.size("found") > 0).select("row", "doc_id").join(secrets, "row", "left").select("doc_id", named.alias("secrets"))
    none = found.where(F.size("found") == 0).select("doc_id", F.lit(None).cast(some.schema["secrets"].dataType).alias("secrets"))
    return some.unionAll(none).withColumn("secrets", F.coalesce("secrets", F.array().cast(some.schema["secrets"].dataType)))
