"""Documents and their token counts in flat token files that have no index.

A flat file is nothing but token ids of a fixed width, with an end-of-document id after each document.
The files are cut into blocks that tasks read on their own. A task finds all end ids of its block in one
vectorised comparison. Documents that cross blocks are stitched by a prefix scan over one small row
for each block: how many documents ended before it, and where the last one did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.llm.storage import stored

BLOCK_TOKENS = 4 << 20


@dataclass(frozen=True)
class Layout:
    """How a flat file stores ids: little-endian numbers of ``width`` bytes, ``end_id`` after each document."""

    width: int
    end_id: int


def file_blocks(spark: SparkSession, path: str, width: int, block_tokens: int) -> DataFrame:
    """The blocks of all files below ``path``: (path, block, first, tokens). File contents aren't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    tokens = F.floor(F.col("length") / width)
    last = F.floor((tokens - 1) / block_tokens)
    blocks = files.where(F.col("length") >= width).select("path", tokens.alias("in_file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    first = F.col("block") * block_tokens
    return blocks.select("path", "block", first.alias("first"), F.least(F.lit(block_tokens).cast("long"), F.col("in_file") - first).alias("tokens"))


def block_ends(blocks: DataFrame, layout: Layout) -> DataFrame:
    """``blocks`` with ``ends``, the places of all end ids in each, counted in tokens from the file's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                system, name = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(row["tokens"] * layout.width, row["first"] * layout.width), f"<u{layout.width}")
                ends = row["first"] + np.flatnonzero(ids == layout.end_id)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([ends], pa.list_(pa.int64()))], [*batch.schema.names, "ends"])

    return blocks.mapInArrow(run, blocks.select("*", F.array(F.lit(0).cast("long")).alias("ends")).schema)


def document_lengths(spark: SparkSession, path: str, layout: Layout, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document of the files below ``path``: (path, doc_no, start, n_tokens, ended).

    ``doc_no`` counts from 0 in each file, ``start`` is the document's first token in the file, and
    ``n_tokens`` includes the end id. Two end ids in a row enclose an empty document of one token. Tokens
    after a file's last end id are a document that has not ``ended``. Empty files have no documents, and a
    part of a token at a file's end is left out.
    """
    blocks = file_blocks(spark, path, layout.width, block_tokens)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scanned = stored(block_ends(blocks.repartition(parts, "path", "block"), layout), "token-ends")
    small = scanned.select("path", "block", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last_end"), (F.col("first") + F.col("tokens")).alias("until"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = small.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ended_before"),
        F.coalesce(F.max("last_end").over(earlier), F.lit(-1)).alias("end_before"),
    )
    found = scanned.where(F.size("ends") > 0).join(carried, ["path", "block"])
    numbered = found.select("path", "ended_before", "end_before", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("end_before")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    ended = numbered.select("path", (F.col("ended_before") + F.col("i")).alias("doc_no"), start.alias("start"), (F.col("end") - start + 1).alias("n_tokens"), F.lit(True).alias("ended"))
    files = small.groupBy("path").agg(F.sum("n").alias("doc_no"), (F.coalesce(F.max("last_end"), F.lit(-1)) + 1).alias("start"), F.max("until").alias("until"))
    open_ends = files.where("until > start").select("path", "doc_no", "start", (F.col("until") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(open_ends)
