"""Streaming ingest of N-Triples dump files as they land in a folder.

Files are read as a stream of text lines, one file per micro-batch, and parsed with the same rules
as the batch parser. Progress lives in the query's checkpoint folder, so a restarted query neither
skips nor repeats a file. Output is written from ``foreachBatch`` into a folder per batch id that a
replay of the same batch overwrites, which keeps every write idempotent (exactly-once results).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripleframe.sources import ntriples


def dump_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame ``(path, value)`` of the lines of files arriving under ``landing``."""
    return (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .schema("value string")
        .text(landing)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )


def _parsed(lines: DataFrame) -> DataFrame:
    return ntriples.classify_lines(lines.withColumn("line_no", F.lit(None).cast("long")))


def load_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    graph: str = "people_stream",
    available_now: bool = True,
) -> StreamingQuery:
    """Append the valid triples of arriving dump files to graph ``graph`` under ``out``.

    ``out/triples/batch=<id>`` holds the triples of each batch and ``out/quarantine/batch=<id>``
    its bad lines. With ``available_now`` the query processes what has landed and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch).persist()
        (
            parsed.filter(F.col("status") == "valid")
            .select(F.lit(graph).alias("graph"), "subject", "predicate", "object")
            .write.mode("overwrite")
            .parquet(f"{out}/triples/batch={batch_id}")
        )
        (
            parsed.filter(F.col("status") == "bad")
            .select("path", "value")
            .write.mode("overwrite")
            .parquet(f"{out}/quarantine/batch={batch_id}")
        )
        parsed.unpersist()

    writer = dump_line_stream(spark, landing).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loaded_triples(spark: SparkSession, out: str) -> DataFrame:
    """The triples stored by :func:`load_stream` so far."""
    return spark.read.schema("graph string, subject string, predicate string, object string, batch long").parquet(
        f"{out}/triples"
    ).select("graph", "subject", "predicate", "object")


def count_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep ``out/counts`` equal to the per-predicate count of valid lines of all arrived files.

    The running counts are Structured Streaming aggregation state (one row per predicate, kept in
    the checkpoint); each batch rewrites the whole small counts table. A batch writes all of the state's
    partitions, so a folder with many files is counted sooner with more ``files_per_batch``.
    """
    counts = (
        _parsed(dump_line_stream(spark, landing, files_per_batch))
        .filter(F.col("status") == "valid")
        .groupBy("predicate")
        .agg(F.count(F.lit(1)).alias("nr"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def predicate_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts table maintained by :func:`count_stream`."""
    return spark.read.parquet(f"{out}/counts").select("predicate", "nr")
