"""An archive of connections by capture day that grows with each day's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.sources.tables import read_table

ARCHIVE_SCHEMA = T.StructType([*S.CONNECTION_SCHEMA.fields, T.StructField("capture_day", T.DateType()), T.StructField("delivery_day", T.DateType())])


def _last_delivery(spark: SparkSession, folder: str) -> str:
    """The day of the last delivery that was loaded in full; empty for a new archive."""
    return spark.read.json(f"{folder}/_manifest").first()["last_delivery"] if W.committed_run(spark, folder) else ""


def archived(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all deliveries that were loaded in full."""
    last = _last_delivery(spark, folder)
    if not last:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/records").where(F.col("delivery_day") <= F.lit(last).cast("date"))


def add_deliveries(rows: DataFrame, folder: str) -> None:
    """Add to the archive in ``folder`` the records that it lacks.

    A delivery is all rows received on one UTC day.  Deliveries up to the last
    one loaded are skipped.  Each record is stored once, below the day of its
    capture and that of its first delivery, so a delivery only ever writes
    partitions of its own and can be redone after a stop.
    """
    spark = rows.sparkSession
    loaded = _last_delivery(spark, folder)
    new = (rows.withColumn("capture_day", F.to_date("captured_at")).withColumn("delivery_day", F.to_date("received_at"))
           .where(F.col("delivery_day").cast("string") > loaded))
    last = new.agg(F.max("delivery_day").cast("string")).first()[0]
    if last is None:
        return
    days = [r[0] for r in new.select("capture_day").distinct().collect()]
    known = archived(spark, folder).where(F.col("capture_day").isin(days)).select("record_id", "capture_day")
    # Copies are equal, so any one of a record's rows will do.
    added = new.withColumn("delivery_day", F.min("delivery_day").over(Window.partitionBy("record_id"))).dropDuplicates(["record_id"]).join(known, ["record_id", "capture_day"], "left_anti").select(*ARCHIVE_SCHEMA.names)
    (added.repartition("capture_day", "delivery_day", F.pmod("record_id", F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_day", "delivery_day").parquet(f"{folder}/records"))
    W.commit(spark, folder, f"{folder}/records", last_delivery=last)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery added to each capture day, and what that day held afterwards."""
    added = archived(spark, folder).groupBy("delivery_day", "capture_day").agg(F.count(F.lit(1)).alias("new_records"))
    so_far = Window.partitionBy("capture_day").orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("archived_records", F.sum("new_records").over(so_far))


def update_capture_archive(spark: SparkSession, root: str) -> DataFrame:
    """Bring the archive of the test capture up to date and report what each delivery added."""
    folder = W.workspace_for(spark, root) + "/capture_archive"
    add_deliveries(read_table(spark, root, "conn_test"), folder)
    return delivery_report(spark, folder)


UPDATE_CAPTURE_ARCHIVE_SQL = """
WITH r AS (SELECT record_id, min(CAST(received_at AS DATE)) AS delivery_day, min(CAST(captured_at AS DATE)) AS capture_day FROM conn_test GROUP BY record_id),
     n AS (SELECT delivery_day, capture_day, count(*) AS new_records FROM r GROUP BY ALL)
SELECT delivery_day, capture_day, new_records::BIGINT AS new_records,
       (sum(new_records) OVER (PARTITION BY capture_day ORDER BY delivery_day))::BIGINT AS archived_records
FROM n
"""
