"""Small golden cases: scaling, median, information gain and blocked gain."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowsentry.operators import gain as G
from flowsentry.operators import ordering as ORD
from flowsentry.operators import scaling as SC


def test_scaling_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (6.0,), (None,), (float("nan"),)], "x double")
    stats = SC.fit_numeric_stats(df, ["x"])
    assert stats.n == [4]
    z = [r[0] for r in df.select(*SC.zscore_columns(df, stats)).collect()]
    want = [-1.069045, -0.534522, 0.0, 1.603567]
    assert all(abs(a - b) < 1e-6 for a, b in zip(z[:4], want)) and z[4] is None and z[5] is None
    mm = [r[0] for r in df.select(*SC.minmax_columns(df, ["x"], stats.min, stats.max)).collect()]
    assert mm[:4] == [0.0, 0.2, 0.4, 1.0] and mm[4] is None
    med = SC.exact_medians(df, ["x"]).first()
    assert med.median == 2.5 and med.missing == 2


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    stats = SC.fit_numeric_stats(df, ["x"])
    assert stats.sd == [0.0]
    z = [r[0] for r in df.select(*SC.zscore_columns(df, stats)).collect()]
    mm = [r[0] for r in df.select(*SC.minmax_columns(df, ["x"], stats.min, stats.max)).collect()]
    assert z == [0.0, 0.0, 0.0] and mm == [0.0, 0.0, 0.0]


def test_approx_median_rank_bound(spark):
    df = spark.range(10_001).select(((F.col("id") * 7919) % 10_001).cast("double").alias("x"))
    m = SC.approx_medians(df, ["x"]).first().median
    below = df.where(F.col("x") < m).count()
    above = df.where(F.col("x") > m).count()
    n = 10_001
    assert below <= n / 2 + 0.001 * n and above <= n / 2 + 0.001 * n


def _eight_rows(spark):
    labels = ["normal"] * 4 + ["DoS"] * 2 + ["Probe"] * 2
    a = [0, 0, 0, 0, 1, 1, 1, 1]
    b = [0, 1, 0, 1, 0, 1, 0, 1]
    c = [7] * 8
    d = list(range(8))
    rows = [(i, labels[i], float(a[i]), float(b[i]), float(c[i]), float(d[i])) for i in range(8)]
    return spark.createDataFrame(rows, "ord long, family string, a double, b double, c double, d double")


def test_information_gain_golden(spark):
    df = _eight_rows(spark)
    feats = ["a", "b", "c", "d"]
    table = G.contingency(df, feats, {})
    got = {r.source_feature: r for r in G.feature_gains(table, feats).collect()}
    assert abs(got["a"].label_entropy - 1.5) < 1e-9
    want = {"a": (1.0, 0.311278, 0.311278), "b": (0.0, 0.0, 0.0), "c": (0.0, 0.0, 0.0), "d": (1.5, 0.811278, 0.811278)}
    for f, (ig, dos, probe) in want.items():
        r = got[f]
        assert abs(r.information_gain - ig) < 1e-6, f
        assert abs(r.dos_importance - dos) < 1e-6 and abs(r.probe_importance - probe) < 1e-6
    comb = {r.source_feature: r.c for r in G.with_combined(G.feature_gains(table, feats))
            .select("source_feature", F.col("combined_score").alias("c")).collect()}
    assert abs(comb["a"] - 0.312278) < 1e-6 and abs(comb["d"] - 0.994833) < 1e-6 and comb["b"] < 1e-3
    assert not any(math.isnan(v) for v in comb.values())


def test_blocked_gain_golden(spark):
    df = _eight_rows(spark)
    feats = ["a", "b", "c", "d"]
    pos = ORD.row_positions(df, ["ord"], partitions=3, position_col="_pos") \
        .withColumn("_block", F.floor(F.col("_pos") / 4))
    table = G.contingency(pos, feats, {}, extra_keys=["_block"])
    got = {r.source_feature: r.information_gain for r in G.feature_gains(table, feats).collect()}
    assert abs(got["a"] - 1) < 1e-6 and abs(got["b"] - 1) < 1e-6 and abs(got["c"] - 1) < 1e-6
    assert abs(got["d"] - 1.5) < 1e-6


def test_row_positions_exact_with_ties(spark):
    data = [(i % 5, i) for i in range(200)] + [(2, 999)] * 50
    df = spark.createDataFrame(data, "k long, v long").repartition(6)
    out = ORD.row_positions(df, ["k"], partitions=4).collect()
    assert sorted(r.position for r in out) == list(range(250))
    by_pos = sorted(out, key=lambda r: r.position)
    assert [r.k for r in by_pos] == sorted(r.k for r in out)


def test_exact_median_with_coarse_sketch(spark):
    import random
    import statistics
    rnd = random.Random(7)
    for n in (999, 1000):
        # Made-up values with heavy repeats so the bracket holds ties.
        vals = [float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13])) * rnd.choice([1, 10]) for _ in range(n)]
        vals += [float(rnd.randint(0, 10_000)) for _ in range(n)]
        df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(vals)] + [(None, None)],
                                   "x double, y double").repartition(5)
        got = {r.feature: r for r in SC.exact_medians(df, ["x", "y"]).collect()}
        assert got["x"].median == statistics.median(vals) and got["x"].missing == 1
        assert got["y"].median == statistics.median(range(len(vals)))
