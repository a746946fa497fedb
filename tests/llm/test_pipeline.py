"""The corpus pipeline end to end on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.decontaminate import mark_passages
from shelfwise.llm.simhash import mark_near_duplicates


def test_stages(spark, sf001):
    start = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up rows: texts that are null, empty or very long, and a row that comes twice.
    long = " ".join(f"word{i} of a long report." for i in range(60_000))
    rows = [(5000, None, "en", None, 0), (5001, "", "en", "web", 0), (5002, long, "en", "web", len(long)), (5002, long, "en", "web", len(long))]
    docs = start = start.union(spark.createDataFrame(rows, start.schema)).withColumns(
        {"found": F.lit(1), "score": F.lit("x"), "copy": F.lit("own"), "mixed": F.lit(2), "mix": F.lit(3)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.schema.names == start.schema.names
    assert 0 < docs.count() < start.count()
    assert mark_near_duplicates(docs).where("not doc_id <=> component").count() == 0
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert mark_passages(docs, items, ["doc_id"], "f").where("f.n_hit > 0").count() == 0
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert mixed.select("doc_id").distinct().join(docs, "doc_id", "anti").count() == 0
    assert mixed.count() > docs.count() / 2
    assert mixed.where("copy <> 'own' or mixed <> 2 or mix <> 3").count() == 0 and mixed.columns[:-1] == docs.columns


def test_no_documents(spark, sf001, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
