"""Exact stratified split and resample: quotas, determinism and partition independence."""

from __future__ import annotations

import math
from collections import Counter


from flowsentry.operators import sampling as SMP
from flowsentry.plans import splits as SP
from flowsentry.plans.traffic import valid_with_family


def _quotas(counts: dict[str, int], m: int) -> dict[str, int]:
    n = sum(counts.values())
    base = {c: (k * m) // n for c, k in counts.items()}
    left = m - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * m) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def test_split_quotas_exact(spark, sf_small):
    rows = SP.stratified_split(spark, sf_small).collect()
    fam = Counter(r.family for r in rows)
    val = Counter(r.family for r in rows if r.split == "val")
    m = math.ceil(0.2 * sum(fam.values()))
    assert sum(val.values()) == m
    assert dict(val) == {k: v for k, v in _quotas(dict(fam), m).items() if v}
    total = valid_with_family(spark, sf_small, "conn_train").count()
    assert len(rows) == total


def test_split_independent_of_partitioning(spark, sf_small):
    base = valid_with_family(spark, sf_small, "conn_train").select("record_id", "family")
    a = SMP.stratified_split(base, 0.2).where("split = 'val'").groupBy("record_id").count().collect()
    b = SMP.stratified_split(base.repartition(7), 0.2).where("split = 'val'").groupBy("record_id").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_split_with_heavy_copies(spark):
    # Made-up rows: one record redelivered 300 times next to 700 single records.
    data = [(1, "normal")] * 300 + [(i, "normal" if i % 3 else "DoS") for i in range(2, 702)]
    df = spark.createDataFrame(data, "record_id long, family string").repartition(5)
    out = SMP.stratified_split(df, 0.2, bits=2)
    counts = Counter((r.family, r.split) for r in out.collect())
    fam = Counter(f for _, f in data)
    q = _quotas(dict(fam), math.ceil(0.2 * len(data)))
    assert counts[("normal", "val")] == q["normal"] and counts[("DoS", "val")] == q["DoS"]
    assert sum(counts.values()) == len(data)


def test_resample_exact_counts(spark):
    data = [(i, "normal") for i in range(600)] + [(1000 + i, "DoS") for i in range(300)] + [(5000, "U2R")] * 5
    df = spark.createDataFrame(data, "record_id long, family string").repartition(4)
    out = SMP.stratified_resample(df, 200, bits=4).collect()
    assert len(out) == 200
    c = Counter(r.family for r in out)
    assert dict(c) == _quotas({"normal": 600, "DoS": 300, "U2R": 5}, 200)
    src = set(data)
    assert all((r.record_id, r.family) in src for r in out)
    again = SMP.stratified_resample(df.repartition(3), 200, bits=4).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, again))


def test_resample_passthrough_when_small(spark, sf_small):
    out = SP.stratified_resample(spark, sf_small)
    assert out.count() == valid_with_family(spark, sf_small, "conn_train").count()


def test_split_sizes(spark, sf_small):
    got = {r.split: r for r in SP.split_sizes(spark, sf_small).collect()}
    assert set(got) == {"train", "val", "test"}
    assert len({r.features for r in got.values()}) == 1
    total = got["train"].rows + got["val"].rows
    assert got["val"].rows == math.ceil(0.2 * total)
    assert got["test"].rows == valid_with_family(spark, sf_small, "conn_test").count()


def test_split_keeps_copies_of_a_shuffled_table(spark):
    # Made-up rows: 6,000 copies of one record, shuffled, with partitions that Spark merges at run time.
    data = [(1, "normal")] * 6000 + [(i, "normal") for i in range(2, 4002)]
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        df = spark.createDataFrame(data, "record_id long, family string").repartition("record_id")
        counts = Counter(r.split for r in SMP.stratified_split(df, 0.2).collect())
    finally:
        spark.conf.set(size, before)
    assert counts == {"train": 8000, "val": 2000}
