"""One function per corpus job, taking a session and the folder of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (credentials, licenses, main_text, manifest, mixing, near_duplicates, packing, periodic_runs, quality_model, quality_rules,
                           token_files, vector_search, web_archives)
from roadwatch.llm.words import WORD
from roadwatch.session import run_dir
from roadwatch.tables import read_table

#: A document scored at least so high counts as good.
GOOD_SCORE = 0.7


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind each verdict?"""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of each document lie in training sequences of 2048 tokens?"""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back: where are each document's ids, and what are they?"""
    folder = run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does a mix with weighted sources take from each document?"""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    return mixing.taken(read_table(spark, tables_dir, "documents"), words)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back: what did each capture hold, and what does it revisit?"""
    folder = run_dir(spark, "archives")
    web_archives.write_captures(read_table(spark, tables_dir, "pages"), folder)
    return web_archives.read_captures(spark, folder, payloads=False).select(
        "metadata.page_id", "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), "metadata.refers_to", "response.url")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document of good quality, by a model that never saw a quarter of the labels?"""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = quality_model.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return quality_model.score(docs, weights).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each page say, without menus, adverts and everything else around its article?"""
    texts = main_text.extract(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten vectors are nearest to every hundredth vector?"""
    vectors = vector_search.usable(read_table(spark, tables_dir, "embeddings"), "embedding")
    return vector_search.search(vectors, vectors.where("vec_id % 100 = 0"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by four-word shingles, and which one stays?"""
    found = near_duplicates.find(read_table(spark, tables_dir, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses does each document state?"""
    return licenses.scan(read_table(spark, tables_dir, "documents"))


def check_manifest(docs: DataFrame) -> DataFrame:
    """Which documents still hold what a manifest of them recorded?

    ``docs`` has the documents' columns and ``found_text``, what their text reads now.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf, found = (manifest.digest(*map(F.col, fields), F.col(text)) for text in ("text", "found_text"))
    folder = run_dir(docs.sparkSession, "manifest")
    manifest.write_manifest(docs.select("source", F.col("doc_id").cast("long"), leaf.alias("leaf"), found.alias("found_leaf")), folder)
    proven = manifest.prove(docs.sparkSession, folder)
    siblings = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        manifest.folded(F.col("found_leaf"), F.col("siblings")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def describe_repetition(docs: DataFrame) -> DataFrame:
    """How much of each document repeats itself, and what is left without the repetitions?"""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return periodic_runs.detect(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document hold passwords, keys and tokens, and how many of them look live?"""
    spans = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["kind"].isin(list(credentials.ALWAYS)))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in credentials.ALWAYS]
    return credentials.scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform(base, spans), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", spans), ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
