"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards, and a small map says
which shard holds each slot. The map follows the bytes in the slots, so shards come out about equal.
When sizes shift or shards are added, only the map is edited: a new version moves few slots and leaves
the others, with their records, where they are.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.session import read_table, work_dir

SLOTS = 4096
SHARDS = 24
# Each record takes this many bytes besides its text.
RECORD_BYTES = 8
# On rebalancing, a shard keeps its slots until it is this share above the mean.
SLACK = 0.001


def virtual_slot(doc_id: str, text: str) -> Column:
    """The slot of a record: a hash of its id, or of its text where it has no id."""
    return F.pmod(F.xxhash64(F.when(F.col(doc_id).isNull(), F.col(text)), F.col(doc_id)), F.lit(SLOTS)).cast("int")


def sized(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, the bytes each takes in a shard, and its ``virtual_slot``."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    return docs.withColumns({"size": size, "virtual_slot": virtual_slot(doc_id, text)})


def edited_map(loads: dict[int, int], shards: int, old: dict[int, int] | None = None) -> dict[int, int]:
    """The shard of every slot, given the bytes in each, for ``shards`` shards of about equal size.

    Slots stay where ``old`` has them while their shard has room. The others, largest first, go to the
    shard that is then the smallest.
    """
    room = (1 + SLACK) * sum(loads.values()) / shards
    held, found, free = [[0, 0, shard] for shard in range(shards)], {}, []
    for slot in sorted(range(SLOTS), key=lambda s: (-loads.get(s, 0), s)):
        shard, size = (old or {}).get(slot, shards), loads.get(slot, 0)
        if shard < shards and held[shard][0] + size <= room:
            held[shard][0] += size
            held[shard][1] += 1
            found[slot] = shard
        else:
            free.append(slot)
    heapify(held)
    for slot in free:
        size, n, shard = heappop(held)
        found[slot] = shard
        heappush(held, [size + loads.get(slot, 0), n + 1, shard])
    return found


def save_map(sized_docs: DataFrame, path: str, version: int, shards: int = SHARDS) -> DataFrame:
    """Fit the slot map to the bytes of ``sized_docs`` and write it as a version below ``path``.

    From version 2 on, the map starts from the version before. Returns the new map: (slot, shard).
    """
    spark = sized_docs.sparkSession
    # One row for each of the SLOTS slots.
    loads = {r[0]: r[1] for r in sized_docs.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    old = {r.slot: r.shard for r in read_map(spark, path, version - 1).collect()} if version > 1 else None
    rows = sorted(edited_map(loads, shards, old).items())
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a stored slot map: (slot, shard)."""
    return spark.read.parquet(f"{path}/version={version}")


def placed(sized_docs: DataFrame, slot_map: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``sized_docs`` with its ``shard`` and ``place``, the row's number in the shard from 0 without gaps.

    Rows are counted within their virtual slots, and the slots' counts along each shard.
    """
    counts = sized_docs.groupBy("virtual_slot").count()
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    filled = slot_map.join(counts, F.col("slot") == F.col("virtual_slot"))
    starts = filled.select("virtual_slot", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    row = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(doc_id)) - 1
    # The map has SLOTS rows at most.
    return sized_docs.withColumn("row", row).join(F.broadcast(starts), "virtual_slot").withColumn("place", F.col("first") + F.col("row")).drop("first", "row")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document and its place there, for shards of about equal bytes.

    ``law`` names what holds: sizes are near equal. A further shard would take slots by their bytes, so
    ``grown_shard`` is null. Nulls in the text count as no bytes.
    """
    docs = sized(read_table(spark, tables, "documents").select("doc_id", "text"))
    docs = docs.select("doc_id", "size", "virtual_slot", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    shards = placed(docs, save_map(docs, work_dir(spark, "slot-map"), 1))
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
