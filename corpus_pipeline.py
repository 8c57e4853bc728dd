"""From raw documents to training sequences, in stages that are each written and read again.

Every stage takes the documents that its predecessor kept and returns documents with the same
columns; the last one returns where each piece of text lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from roadwatch.llm.queries import GOOD_SCORE
from roadwatch.llm.words import WORD
from roadwatch.session import join, run_dir
from roadwatch.tables import read_table


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep(docs)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones scores as good."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_model.scorer(spark, quality_model.train(docs, labels))
    return docs.where(score(F.col("text")) >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return mixing.repeat(docs, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of a fixed number of tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept in the shared folder."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
