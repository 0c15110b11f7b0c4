"""Connection logs as text files, plain or gzipped, read as capture lines.

Every line keeps its file and its place in it, so that a line in quarantine can
be found again.  Large plain files are read by many tasks; a gzip file can only
be read by one, which hands its lines on at once so that others parse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.session import broadcast_if_small
from flowsentry.sources import capture_text as CT


def _below(spark: SparkSession, folder: str) -> F.Column:
    """The path of a line's file below ``folder``."""
    depth = len([part for part in spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().split("/") if part])
    without_scheme_and_host = F.regexp_replace("file_path", "^[^/]+:(//[^/]*)?", "")
    parts = F.slice(F.split(without_scheme_and_host, "/"), 2 + depth, 1 << 20)
    return F.url_decode(F.replace(F.array_join(parts, "/"), F.lit("+"), F.lit("%2B")))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, file_name, line_no, line) of every log file below ``folder``.

    ``file_name`` is the path below the folder and ``line_no`` counts from 1.
    ``line_id`` is unique, and stays the same while the files do.
    """

    zipped = F.endswith(F.col("_metadata.file_path"), F.lit(".gz"))

    def read(files: F.Column) -> DataFrame:
        lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).where(files)
        return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("file_path"),
                            F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))

    # Ids of both kinds of file stay apart by their last bit.
    plain = read(~zipped).withColumn("line_id", F.col("line_id") * 2)
    unzipped = read(zipped).withColumn("line_id", F.col("line_id") * 2 + 1)
    # Lines of one block are numbered in a row; earlier blocks of the file come before.
    blocks = plain.unionByName(unzipped).groupBy("file_path", "start").agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_path").orderBy("start")) - F.col("n")
    places = blocks.select("file_path", "start", "first", earlier.alias("before"))
    lines = plain.unionByName(unzipped.repartition("line_id")).join(broadcast_if_small(places), ["file_path", "start"])
    place = F.col("before") + F.expr("(line_id - first) div 2") + 1
    return lines.select("line_id", _below(spark, folder).alias("file_name"), place.alias("line_no"), "line")


def read_connection_log(spark: SparkSession, folder: str) -> DataFrame:
    """The 42 typed fields of every well-formed line; ``capture_text`` tells what is wrong with the others."""
    return CT.parse_capture_lines(read_log_lines(spark, folder)).select(*S.RECORD_FIELDS)
