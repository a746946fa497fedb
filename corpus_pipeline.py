"""From raw documents to a training mix: clean, de-duplicate, decontaminate, weigh sources.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step before
kept, and the folder of the tables, and returns the documents it keeps; the last one returns the
mix.  ``run`` writes what every step returns and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm.decontaminate import mark_passages
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.mixing import training_order
from shelfwise.llm.quality import score_quality
from shelfwise.llm.queries import GOOD_SCORE, train_on_folder
from shelfwise.llm.simhash import mark_near_duplicates
from shelfwise.session import new_run_dir


def _free(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text the quality model does not reject; empty ones are scored like others."""
    score = _free(docs, "score")
    return (score_quality(docs, train_on_folder(spark, root, docs), docs.columns, score)
            .where(F.col(score) >= GOOD_SCORE).drop(score))


def drop_repeated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that an earlier one has, exactly or nearly."""
    lines = _free(docs, "lines")
    return (drop_repeated_lines(docs, name=lines).drop(lines)
            .withColumns({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest id.

    Rows that share an id are one document and stay or go together.
    """
    marked = mark_near_duplicates(docs)
    first = marked.where(F.col("doc_id").eqNullSafe(F.col("component"))).select(F.col("doc_id").alias("first"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = _free(docs, "found")
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return mark_passages(docs, items, docs.columns, found).where(F.col(f"{found}.n_hit") == 0).drop(found)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: documents in the order they are read, repeated as their source's weight asks."""
    return training_order(docs, _free(docs, "mix"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
