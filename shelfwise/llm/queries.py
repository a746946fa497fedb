"""Corpus jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.decontaminate import mark_passages
from shelfwise.llm.lattice import link_embeddings
from shelfwise.llm.licenses import find_notices, train_notices
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.quality import score_quality, train_quality
from shelfwise.llm.ranking import rank_documents
from shelfwise.llm.simhash import mark_near_duplicates
from shelfwise.llm.suffixes import remove_repeats
from shelfwise.llm.url_filter import judge_urls
from shelfwise.llm.warc import read_records, write_archives

GOOD_SCORE = 0.3
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = mark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"),
                          ["doc_id"], "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def run_simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, by SimHash fingerprint."""
    return mark_near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def run_embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links between near-duplicate embeddings, and the one row to keep of each linked group."""
    return link_embeddings(_table(spark, root, "embeddings")).select(
        "vec_id", "n_links", F.col("component").alias("component_id"),
        (F.col("vec_id") == F.col("component")).alias("kept"))


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix with weighted sources takes of every document."""
    return mix_sources(_table(spark, root, "documents"), ["doc_id"], "mixed").select(
        "doc_id", "mixed.size", "mixed.source_size", "mixed.target", "mixed.taken")


def run_page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read every record back by its index entry, and tell what was stored."""
    return read_records(write_archives(_table(spark, root, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def in_test_fold(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure what was learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_on_folder(spark: SparkSession, root: str, docs: DataFrame):
    labels = _table(spark, root, "labels").where(~in_test_fold(F.col("doc_id")))
    return train_quality(docs, labels)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside the test fold."""
    docs = _table(spark, root, "documents")
    return score_quality(docs, train_on_folder(spark, root, docs), ["doc_id"], "score").select(
        "doc_id", F.coalesce(in_test_fold(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur, exactly or nearly, before."""
    return drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("lines.all").alias("n_lines"), F.col("lines.removed").alias("n_removed"), "text")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is passages that occur elsewhere too, and what is left."""
    return remove_repeats(_table(spark, root, "documents"), ["doc_id"], "left").select(
        "doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", F.sha2("left.kept", 256).alias("kept_sha256"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that every document names, and how surely."""
    docs = _table(spark, root, "documents")
    return find_notices(docs, train_notices(docs), ["doc_id"], "notices").select(
        "doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"),
        F.size("notices").cast("long").alias("n_notices"), F.array_min("notices.probability").alias("least_probability"))


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that fit every benchmark item best, by the terms they share."""
    return rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
