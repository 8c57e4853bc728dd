"""The word that was probably meant for a searched word that no document has.

Words are compared without their accents, by the least number of inserted, deleted or replaced
characters. Comparing every searched word with the whole vocabulary isn't needed: of a word cut into one
piece more than there are edits, some piece is unchanged in the other word, and moved by no more places
than there are edits. So words are joined on such pieces first, and only those pairs are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadwatch.operators import search
from roadwatch.session import share_package

#: Edits allowed for searched words of up to so many characters, and for longer ones.
EDITS = {2: 0, 5: 1}
MOST_EDITS = 2


@F.pandas_udf(StringType())
def without_accents(words: pd.Series) -> pd.Series:
    """Words after canonical decomposition, minus combining marks: ``ñ`` becomes ``n``."""
    return words.map(lambda w: w and "".join(c for c in unicodedata.normalize("NFD", w) if unicodedata.category(c)[0] != "M"))


def allowed_edits(word: Column) -> Column:
    edits = F.lit(MOST_EDITS)
    for length, n in sorted(EDITS.items(), reverse=True):
        edits = F.when(F.length(word) <= length, F.lit(n)).otherwise(edits)
    return edits


def _pieces(searched: bool) -> Column:
    """Pieces of ``plain``, each with the edits it is for, its number, and the size of the known word.

    A known word is cut into one piece more than there are edits. For a searched word, these are the places
    where such pieces of a known word stand that is ``edits`` longer or shorter at most.
    """
    shifts = lambda e: range(-e, e + 1) if searched else (0,)
    places = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in (("edits", e), ("number", i), ("longer", longer), ("moved", moved))])
                       for e in range(MOST_EDITS + 1) for i in range(e + 1) for longer in shifts(e) for moved in shifts(e)])

    def piece(p: Column) -> Column:
        size = F.length("plain") + p["longer"]
        start, end = (F.floor(size * (p["number"] + i) / (p["edits"] + 1)).cast("int") for i in (0, 1))
        fits = (size > 0) & (start + p["moved"] >= 0) & (end + p["moved"] <= F.length("plain"))
        return F.when(fits, F.struct(p["edits"].alias("edits"), p["number"].alias("number"), size.alias("size"),
                                     F.substring("plain", start + p["moved"] + 1, end - start).alias("piece")))

    if searched:
        places = F.filter(places, lambda p: p["edits"] == F.col("allowed"))
    return F.array_distinct(F.array_compact(F.transform(places, piece)))


def suggest_words(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """For each searched word that no document has in the searched field, the field's nearest word.

    One row per ``parameter`` and unknown ``word``: ``requests`` (valid requests that have it there) and
    ``suggestion``, null if no word of the field is near enough or the searched word has a digit. Short words
    allow fewer edits (``EDITS``). Of equally near words the one in most documents counts, then the first by
    its characters.
    """
    share_package(docs.sparkSession)
    names = F.array(*map(F.lit, search.FIELDS))
    known = (search.field_words(search.field_values(search.value_combinations(docs)))
             .groupBy("field", "token").agg(F.sum("docs").alias("n")))
    searched = (search.asked_words(search.valid_requests(requests)).select(F.posexplode("words").alias("field", "toks"))
                .select("field", F.explode("toks").alias("token")).groupBy("field", "token").agg(F.count(F.lit(1)).alias("requests")))
    unknown = searched.join(known, ["field", "token"], "left_anti")
    asked = unknown.where(~F.col("token").rlike("[0-9]")).select(
        "field", F.col("token").alias("word"), without_accents("token").alias("plain"), allowed_edits(F.col("token")).alias("allowed"))
    key = ["field", "edits", "size", "number", "piece"]
    pairs = (asked.select("field", "word", F.col("plain").alias("asked"), "allowed", F.inline(_pieces(searched=True)))
             .join(known.select("field", "token", "n", without_accents("token").alias("plain"))
                   .select("field", "token", "n", "plain", F.inline(_pieces(searched=False))), key))
    distance = F.levenshtein("asked", "plain")
    nearest = (pairs.withColumn("distance", distance).where("distance <= allowed").groupBy("field", "word")
               .agg(F.min_by("token", F.struct("distance", -F.col("n"), "token")).alias("suggestion")))
    return (unknown.withColumnRenamed("token", "word").join(nearest, ["field", "word"], "left")
            .select(F.get(names, F.col("field")).alias("parameter"), "word", "requests", "suggestion"))
