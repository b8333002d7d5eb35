"""Tables and files that a job keeps in the shared folder while it runs, and column bookkeeping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripleframe.session import work_dir

# Python workers turn columns into Python values in portions of about this size, or one row.
PORTION_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the session's shared folder and read it back.

    What follows starts from files that every executor can read, so nothing is computed twice and a
    lost executor costs only its running tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename every column to a neutral one, so that columns an operator adds cannot clash.

    Returns the renamed table and the new name of each column. ``restored`` undoes it.
    """
    names = [f"own_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), dict(zip(docs.columns, names, strict=True))


def restored(renamed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their first names, from a table made by ``with_own_names``."""
    return renamed.select(*(f"own_{i}" for i in range(len(docs.columns)))).toDF(*docs.columns)


def portions(batch: pa.RecordBatch, size: pa.Array) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose rows' sizes add up to about PORTION_BYTES, one row at least."""
    ends, start = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while start < len(ends):
        limit = PORTION_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
