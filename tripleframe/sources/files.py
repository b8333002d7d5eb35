"""Folders of dump files, in N-Triples or in Turtle with one triple on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.sources import ntriples, turtle

FORMATS = {"ntriples": ntriples.classify_lines, "turtle": turtle.classify_lines}


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(path, line_no, value)`` for every line of the files in a folder, numbered from 1 in each file.

    Lines end at ``\\n`` only, so carriage returns stay in them. Large files are read in blocks by many
    tasks; counting the lines of each block tells where the next one's numbers start.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value"
    )
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(starts, ["path", "block"]).select("path", (F.col("place") + F.col("offset")).alias("line_no"), "value")


def read_folder(spark: SparkSession, path: str, form: str = "ntriples", on_error: str = "fail") -> DataFrame:
    """``(path, line_no, subject, predicate, object)`` for the triples of all files in a folder.

    ``form`` is ``ntriples`` or ``turtle``. A line that is neither a triple nor a comment or declaration
    stops the job (``on_error="fail"``), is left out (``"drop"``), or is a row without terms that has its
    text in a further column ``_corrupt_record`` (``"keep"``).
    """
    if on_error not in ("fail", "drop", "keep"):
        raise ValueError(f"on_error must be fail, drop or keep, not {on_error}")
    lines = FORMATS[form](numbered_lines(spark, path))
    terms = [F.when(F.col("status") == "valid", F.col(name)).alias(name) for name in ("subject", "predicate", "object")]
    bad = F.col("status") == "bad"
    if on_error == "drop":
        lines = lines.filter(~bad)
    if on_error == "fail":
        message = F.concat(F.lit("not a triple: "), "path", F.lit(" line "), F.col("line_no").cast("string"))
        lines = lines.filter(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(True))
    text = [F.when(bad, F.col("value")).alias("_corrupt_record")] if on_error == "keep" else []
    return lines.filter(F.col("status").isin("valid", "bad")).select("path", "line_no", *terms, *text)
