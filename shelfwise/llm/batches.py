"""Column-at-a-time work on text inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20
"""Text handled at once by one task; a longer text is a slice of its own."""


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of an Arrow string column that hold about ``limit`` bytes each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, min(stop, len(texts))
        start = stop


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a null-free string column end to end, and where each row starts."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def annotate(df: DataFrame, text: str, keep: list[str], name: str, dtype: T.DataType,
             work: Callable[[pa.Array], list | pa.Array]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``name``, computed by ``work`` from slices of ``text``.

    ``work`` gets a null-free Arrow string array (null texts are empty) and returns one value
    per row.  Columns travel by position, so their names can clash with nothing.
    """
    columns = list(dict.fromkeys([*keep, text]))
    source = df.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    at, width = columns.index(text), len(keep)
    schema = T.StructType([*source.schema.fields[:width], T.StructField("made", dtype)])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(dtype)
        for batch in batches:
            texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
            for start, stop in text_slices(texts):
                made = work(texts.slice(start, stop - start))
                made = made.cast(kind) if isinstance(made, pa.Array) else pa.array(made, kind)
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:width], made], names=schema.names)

    return source.mapInArrow(run, schema).toDF(*keep, name)
