"""Exact row positions in a global order, computed without a single-task sort.

Rows are range-partitioned on the order key (plus a hash of a per-row id
so that a large run of equal keys is spread over several partitions),
sorted within each partition and numbered locally.  A table of partition
sizes, one row per partition, gives each partition its offset.  The result
is the same as a global ``row_number()`` but the work stays spread over all
tasks.  Rows that tie on the whole order key are interchangeable, so the
order among them does not affect any result built on the positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry import session as W

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def row_positions(df: DataFrame, order_cols: list[str], partitions: int | None = None,
                  position_col: str = "position") -> DataFrame:
    """Add a 0-based ``position`` of each row in the order of ``order_cols``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
    ordered = (keyed.repartitionByRange(n, *[F.col(c) for c in order_cols], F.col("_tie"))
               .sortWithinPartitions(*order_cols, "_tie"))
    numbered = (ordered.withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id()))
    # Materialise once so that the sizes and the numbering come from the same rows.
    numbered = W.lineage_cut(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, F.col("_offset") + local)
            .drop("_tie", "_part", "_mono", "_offset"))
