"""Fresh ids that are never reused: dense, ordered, and assigned without a global window.

A window over the whole table would pull every row into one task.  Instead the
rows are range-partitioned by the ordering columns and sorted inside each
partition; ``monotonically_increasing_id`` then encodes (partition, position),
and a tiny table of per-partition row counts -- one row per partition --
turns that into a dense rank.  The range-partitioned rows are checkpointed
before they are counted, so the counts and the ids are taken from the same
materialised partitions whatever adaptive execution or a lost executor does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_ids(df: DataFrame, order_cols: list[str | Column], start: int | Column,
               id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order_cols`` (ties broken arbitrarily)."""
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
              .checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this window is over the partition-count table only.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + position).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def next_id(df: DataFrame, col: str = "id") -> int:
    """One above the largest id in use (1 for an empty table)."""
    top = df.agg(F.max(col).alias("m")).first()["m"]
    return (top or 0) + 1
