"""Exact stratified sampling that never puts a whole stratum in one task.

Rows of a stratum are ordered by a seeded 64-bit hash of their id (then the
id), so membership is fixed by the seed and independent of partitioning.
The hash is cut into 2^bits buckets: one aggregation counts rows per
(stratum, bucket) - a table of at most strata x 2^bits rows - and running
totals over that small table tell, for every bucket, whether it lies wholly
inside the quota, wholly outside, or straddles the boundary.  Only the
boundary bucket of each stratum is looked at key by key, and only the
copies of the single boundary key (redelivered rows are exact copies and
interchangeable) are numbered row by row, per input partition.  No step
sorts or collects a whole stratum, and a large group of copies is reduced
map-side before any shuffle.

Quotas follow the largest-remainder rule: stratum c of n_c rows gets
floor(n_c m / N) of m, and the rows still missing go one each to the
largest remainders, ties by stratum name.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry.session import lineage_cut

_BIG = "decimal(38,0)"


def largest_remainder_quotas(counts: DataFrame, target: Column, stratum: str = "family",
                             n_col: str = "rows") -> DataFrame:
    """(stratum, rows, quota) for a target total ``target`` (a column over the counts table).

    Runs over the small per-stratum counts table only.
    """
    whole = Window.partitionBy(F.lit(0))
    t = counts.withColumn("_N", F.sum(n_col).over(whole)).withColumn("_m", target)
    prod = F.col(n_col).cast(_BIG) * F.col("_m").cast(_BIG)
    t = t.withColumn("_floor", F.floor(prod / F.col("_N").cast(_BIG)).cast("long")) \
        .withColumn("_rem", (prod - F.col("_floor").cast(_BIG) * F.col("_N").cast(_BIG)))
    t = t.withColumn("_left", F.col("_m") - F.sum("_floor").over(whole))
    order = Window.orderBy(F.desc("_rem"), F.col(stratum))
    t = t.withColumn("_r", F.row_number().over(order))
    quota = F.col("_floor") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)
    return t.select(stratum, n_col, quota.cast("long").alias("quota"))


def seeded_hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def exact_quota_select(df: DataFrame, quotas: DataFrame, stratum: str = "family",
                       id_col: str = "record_id", seed: int = S.DEFAULT_SEED, bits: int = 12,
                       out_col: str = "selected") -> DataFrame:
    """Mark exactly ``quota`` rows of each stratum: those first in (hash(seed, id), id) order.

    ``quotas`` holds (stratum, quota).  Every input row is returned once with
    a boolean ``out_col``.
    """
    h = seeded_hash(id_col, seed)
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))

    # Per (stratum, bucket) sizes and where each bucket sits against the quota.
    buckets = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("_before", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
               .join(quotas.select(stratum, F.col("quota").alias("_q")), stratum, "left")
               .withColumn("_q", F.coalesce(F.col("_q"), F.lit(0)))
               .withColumn("_state", F.when(F.col("_before") + F.col("_bn") <= F.col("_q"), F.lit("in"))
                           .when(F.col("_before") >= F.col("_q"), F.lit("out")).otherwise(F.lit("edge"))))
    # At most strata x 2^bits rows, so broadcasting it is bounded by construction.
    bucket_state = F.broadcast(buckets.select(stratum, "_b", "_before", "_q", "_state"))

    # The boundary key of each stratum, from the distinct keys of its edge bucket.
    edge_state = F.broadcast(buckets.where(F.col("_state") == "edge").select(stratum, "_b", "_before", "_q"))
    edge_rows = keyed.join(edge_state, [stratum, "_b"])
    keys = edge_rows.groupBy(stratum, "_b", "_h", F.col(id_col)).agg(
        F.count(F.lit(1)).alias("_m"), F.first("_before").alias("_before"), F.first("_q").alias("_q"))
    kw = Window.partitionBy(stratum, "_b").orderBy("_h", id_col).rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("_kb", F.col("_before") + F.coalesce(F.sum("_m").over(kw), F.lit(0)))
    boundary = keys.where((F.col("_kb") < F.col("_q")) & (F.col("_kb") + F.col("_m") >= F.col("_q"))) \
        .select(stratum, F.col("_h").alias("_bh"), F.col(id_col).alias("_bid"),
                (F.col("_q") - F.col("_kb")).alias("_take"), "_m")
    # One row per stratum at most.
    boundary = F.broadcast(boundary)

    rows = keyed.join(bucket_state, [stratum, "_b"], "left").join(boundary, stratum, "left")
    less = (F.col("_h") < F.col("_bh")) | ((F.col("_h") == F.col("_bh")) & (F.col(id_col) < F.col("_bid")))
    same = (F.col("_h") == F.col("_bh")) & (F.col(id_col) == F.col("_bid"))
    decided = F.when(F.col("_state") == "in", F.lit(True)) \
        .when(F.col("_state") == "out", F.lit(False)) \
        .when(F.col("_state").isNull(), F.lit(False)) \
        .when(same & (F.col("_take") >= F.col("_m")), F.lit(True)) \
        .when(same, F.lit(None).cast("boolean")) \
        .otherwise(F.coalesce(less, F.lit(False)))
    rows = rows.withColumn("_dec", decided)
    cols = df.columns
    settled = rows.where(F.col("_dec").isNotNull()).select(*cols, F.col("_dec").alias(out_col))

    # Copies of a boundary key that is only partly taken: number them per partition.  Partition ids
    # are written down once, as two branches of a plan may be partitioned differently.
    partial = lineage_cut(rows.where(F.col("_dec").isNull())
                          .withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    per_part = partial.groupBy(stratum, "_pid").agg(F.count(F.lit(1)).alias("_pn"))
    pw = Window.partitionBy(stratum).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_pn").over(pw), F.lit(0))).drop("_pn")
    rn = F.row_number().over(Window.partitionBy(stratum, "_pid").orderBy("_mono"))
    numbered = partial.withColumn("_rn", rn).join(offsets, [stratum, "_pid"])
    chosen = numbered.select(*cols, (F.col("_off") + F.col("_rn") <= F.col("_take")).alias(out_col))
    return settled.unionByName(chosen)


def stratified_split(df: DataFrame, fraction: float = 0.2, stratum: str = "family",
                     id_col: str = "record_id", seed: int = S.DEFAULT_SEED,
                     split_col: str = "split", bits: int = 12) -> DataFrame:
    """Add ``split`` ('train'/'val'): validation gets ceil(fraction N) rows with exact per-stratum quotas."""
    counts = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    # ceil(fraction * N) in exact integer arithmetic.
    frac = Fraction(fraction).limit_denominator(1_000_000)
    target = F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator))
    quotas = largest_remainder_quotas(counts, target.cast("long"), stratum)
    marked = exact_quota_select(df, quotas, stratum, id_col, seed, bits, "_val")
    return marked.withColumn(split_col, F.when(F.col("_val"), F.lit("val")).otherwise(F.lit("train"))).drop("_val")


def stratified_resample(df: DataFrame, n_samples: int = 100_000, stratum: str = "family",
                        id_col: str = "record_id", seed: int = S.DEFAULT_SEED, bits: int = 20,
                        total_rows: int | None = None) -> DataFrame:
    """Draw exactly ``n_samples`` rows with replacement, in stratum proportion; all rows if N <= n_samples.

    Each draw picks a uniform position within its stratum in (hash, id)
    order.  Positions are resolved through per-bucket running totals and
    then within the few drawn buckets only, so the work outside the drawn
    buckets is one counting pass.  Output columns are those of ``df``.
    """
    cols = df.columns
    n_total = df.count() if total_rows is None else total_rows
    if n_total <= n_samples:
        return df
    spark = df.sparkSession
    counts = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("rows"))
    quotas = largest_remainder_quotas(counts, F.lit(n_samples).cast("long"), stratum)
    # Draws: global index j belongs to the stratum whose cumulative quota range holds it.
    # The quota table has one row per stratum, so it is read into a CASE expression.
    plan = sorted((r[stratum], r["rows"], r["quota"]) for r in quotas.collect())
    owner, size, start = None, None, 0
    j = F.col("_j")
    for name, rows_c, q in plan:
        end = start + q
        if q > 0:
            owner = (F.when(j < end, F.lit(name)) if owner is None else owner.when(j < end, F.lit(name)))
            size = (F.when(j < end, F.lit(rows_c)) if size is None else size.when(j < end, F.lit(rows_c)))
        start = end
    draws = spark.range(n_samples).withColumnRenamed("id", "_j") \
        .select("_j", owner.alias(stratum), size.alias("_rows"))
    u = F.xxhash64(F.lit(seed), F.col(stratum), F.col("_j"))
    draws = draws.select(stratum, "_j", F.pmod(u, F.col("_rows")).alias("_pos"))

    keyed = df.withColumn("_h", seeded_hash(id_col, seed)) \
        .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    buckets = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    bw = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_bn").over(bw), F.lit(0)))

    # Resolve the bucket of each draw: interleave bucket starts and draw positions per stratum.
    marks = buckets.select(stratum, F.col("_before").alias("_at"), "_b", "_before",
                           F.lit(None).cast("long").alias("_j"))
    pts = draws.select(stratum, F.col("_pos").alias("_at"), F.lit(None).cast("long").alias("_b"),
                       F.lit(None).cast("long").alias("_before"), "_j")
    sw = Window.partitionBy(stratum).orderBy("_at", F.col("_j").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    located = marks.unionByName(pts) \
        .withColumn("_bb", F.last("_b", ignorenulls=True).over(sw)) \
        .withColumn("_bf", F.last("_before", ignorenulls=True).over(sw)) \
        .where(F.col("_j").isNotNull()) \
        .select(stratum, "_j", F.col("_bb").alias("_b"), (F.col("_at") - F.col("_bf")).alias("_local"))

    # Keys of the drawn buckets only, with their copy counts and running offsets.
    drawn = located.select(stratum, "_b").distinct()
    in_drawn = keyed.join(F.broadcast(drawn), [stratum, "_b"], "left_semi")
    keys = in_drawn.groupBy(stratum, "_b", "_h", F.col(id_col)).agg(
        F.count(F.lit(1)).alias("_m"), *[F.first(F.col(f"`{c}`")).alias(c) for c in cols
                                        if c not in (stratum, id_col)])
    kw = Window.partitionBy(stratum, "_b").orderBy("_h", id_col).rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("_kb", F.coalesce(F.sum("_m").over(kw), F.lit(0)))
    kmarks = keys.select(stratum, "_b", F.col("_kb").alias("_at"), F.lit(None).cast("long").alias("_j"),
                         F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"))
    kpts = located.select(stratum, "_b", F.col("_local").alias("_at"), "_j",
                          F.lit(None).cast(kmarks.schema["_row"].dataType).alias("_row"))
    kw2 = Window.partitionBy(stratum, "_b").orderBy("_at", F.col("_j").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    picked = kmarks.unionByName(kpts) \
        .withColumn("_pick", F.last("_row", ignorenulls=True).over(kw2)) \
        .where(F.col("_j").isNotNull())
    return picked.select("_pick.*").select(*cols)
