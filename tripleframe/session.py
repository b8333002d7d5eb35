"""Session-level helpers: the shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# A side of a join is broadcast only if its values were measured to take no more than this.
BROADCAST_MAX_BYTES = 10 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there, and jobs that must persist side tables write below it,
    so that every executor can read the files back after a task or executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for the side tables of one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on whichever file system the path names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back; an existing folder is an error."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return a DataFrame reading it back.

    Used by the iterative loops, so that each round's plan starts from stored files and a lost
    executor only costs the current round.
    """
    return df.checkpoint(eager=True)


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`cut_lineage`, and also return the row count, observed during the same job.

    Loops that stop on an empty round need the size of every round; observing it while the round
    is written saves a second job per round.
    """
    seen = Observation()
    stored = df.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return stored, int(seen.get["rows"])


class GrowingTable:
    """Rows added in steps and read back without another shuffle on ``keys``.

    Each step is a partition of one Parquet table that is bucketed by ``keys``, so grouping or joining all
    steps by them reads buckets where they lie, and only new rows ever move.
    """

    def __init__(self, spark: SparkSession, keys: list[str], step: str, name: str):
        self.spark, self.keys, self.step = spark, keys, step
        self.path, self.name = work_dir(spark, name), f"{name}_{uuid.uuid4().hex[:12]}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, df: DataFrame, step: int) -> tuple[int, bool]:
        """Add ``df`` as step number ``step``; return its rows and whether they are small enough to broadcast."""
        writer = df.withColumn(self.step, F.lit(step)).write.format("parquet").mode("append").option("path", self.path)
        writer.partitionBy(self.step).bucketBy(self.buckets, *self.keys).saveAsTable(self.name)
        added = self.rows(step)
        n, size = added.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(added)), F.lit(0))).first()
        return n, size <= BROADCAST_MAX_BYTES

    def rows(self, step: int | None = None) -> DataFrame:
        table = self.spark.table(self.name)
        return table if step is None else table.filter(F.col(self.step) == step)

    def close(self) -> DataFrame:
        """Take the table out of the catalog, and return all its rows from its files."""
        schema = self.rows().schema
        self.spark.sql(f"DROP TABLE {self.name}")
        return self.spark.read.schema(schema).parquet(self.path)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes the values of one row take, long literals included."""
    parts = []
    for field in df.schema:
        kind = field.dataType
        if isinstance(kind, StringType):
            parts.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        elif isinstance(kind, (ArrayType, StructType, MapType)):
            parts.append(F.octet_length(F.to_json(F.struct(field.name))))
        else:
            parts.append(F.lit(16))
    return sum(parts, F.lit(16)).cast("long")


def checkpoint_measured(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Like :func:`checkpoint_counted`, and also whether the rows are small enough to broadcast."""
    seen = Observation()
    measures = F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes")
    stored = df.observe(seen, *measures).checkpoint(eager=True)
    return stored, int(seen.get["rows"]), seen.get["bytes"] <= BROADCAST_MAX_BYTES


def bucketed(df: DataFrame, keys: list[str], name: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table bucketed by ``keys`` in the shared folder and scan it back.

    Iterative jobs join the same large table with a changing small one every round. A bucketed scan
    reports its hash partitioning, so those joins shuffle only the small side; the large side is
    shuffled once, here. The bucket count follows ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, name)
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(n, *keys)
        .write.format("parquet")
        .bucketBy(n, *keys)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its measured bytes are few; otherwise leave the join to shuffle.

    Request-derived sides (asked nodes, connection pairs, BFS seeds) are usually tiny, but they grow
    with the request log, so their size is checked instead of assumed.
    """
    size = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
