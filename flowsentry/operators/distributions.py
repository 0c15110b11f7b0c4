"""Running totals and exact quantiles of many groups, whatever the size of a group.

The input is a table of counts: one row per group and value.  It is dealt into
ranges of (group, value), so a large group spreads over many tasks, and each
range is summed up by itself.  What lies before a range comes from a small
table with one row per range and group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.session import lineage_cut


def running_totals(counts: DataFrame, groups: list[str], value: str, sums: list[str]) -> DataFrame:
    """Add ``through_<s>`` and ``total_<s>`` for each column of ``sums``.

    The first is its sum over the group's rows up to and including this value,
    the second over the whole group.  A null value comes before all others; a
    null in a group column forms a group.
    """
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as the ranges are drawn from a sample and must be the same for both uses.
    placed = lineage_cut(counts.repartitionByRange(partitions, *groups, value).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    ends = placed.groupBy("_range", *groups).agg(*(F.sum(s).alias(s) for s in sums))
    starts = ends.select(F.col("_range").alias("_r"), *(F.col(g).alias(f"_g{k}") for k, g in enumerate(groups)),
                         *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"_before_{s}") for s in sums),
                         *(F.sum(s).over(whole).alias(f"total_{s}") for s in sums))
    same = F.col("_range") == F.col("_r")
    for k, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{k}"))
    within = Window.partitionBy("_range", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *(F.sum(s).over(within).alias(f"_within_{s}") for s in sums))
    return summed.join(starts, same).select(*counts.columns, *((F.col(f"_before_{s}") + F.col(f"_within_{s}")).alias(f"through_{s}") for s in sums), *(f"total_{s}" for s in sums))


def values_at_ranks(counts: DataFrame, groups: list[str], value: str, ranks: dict[str, Callable[[Column], Column]],
                    n: str = "n", also: list[str] | None = None) -> DataFrame:
    """Per group: the value at each rank, the number of values as ``n`` and the sums of the columns ``also``.

    A rank counts from 1 and is given as a function of the group's number of
    values.  Rows whose value is null should count 0 values.
    """
    also = also or []
    running = running_totals(counts, groups, value, [n])
    return running.groupBy(*groups).agg(
        *(F.min(F.when(F.col(f"through_{n}") >= rank(F.col(f"total_{n}")), F.col(value))).alias(name) for name, rank in ranks.items()),
        F.sum(n).alias(n), *(F.sum(c).alias(c) for c in also))


def largest_gaps(reference: DataFrame, compared: DataFrame, groups: list[str], within: list[str], value: str) -> DataFrame:
    """The largest difference between two distributions, per group of ``compared``.

    Both tables count values in ``n``; ``reference`` by ``groups`` and
    ``compared`` by ``groups`` and ``within``.  Returns these columns, ``n``
    (the compared values) and ``gap``, the largest absolute difference of the
    two shares of values up to x over all x; null where a side has no values.

    Between two compared values only the reference's share moves, so the gap is
    largest at a compared value or just below one.
    """
    points = (reference.select(*groups, value, F.col("n").alias("reference_n")).unionByName(compared.select(*groups, value, F.lit(0).cast("long").alias("reference_n")))
              .groupBy(*groups, value).agg(F.sum("reference_n").alias("reference_n")))
    known = (running_totals(points, groups, value, ["reference_n"]).where(F.col(value).isNotNull())
             .select(*groups, value, (F.col("through_reference_n") / F.nullif("total_reference_n", F.lit(0))).alias("_share"),
                     ((F.col("through_reference_n") - F.col("reference_n")) / F.nullif("total_reference_n", F.lit(0))).alias("_share_below")))
    both = running_totals(compared.join(known, [*groups, value], "left"), [*groups, *within], value, ["n"])
    share, below = F.try_divide("through_n", "total_n"), F.try_divide(F.col("through_n") - F.col("n"), F.col("total_n"))
    return both.groupBy(*groups, *within).agg(F.sum("n").alias("n"), F.max(F.greatest(F.abs(share - F.col("_share")), F.abs(below - F.col("_share_below")))).alias("gap"))
