"""Monitoring reports against their SQL statements, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from flowsentry.operators import distributions as DIST
from flowsentry.plans import archive as AR
from flowsentry.plans import detector as D
from flowsentry.plans import monitoring as MON
from flowsentry.sources.tables import read_table

from conftest import assert_same_rows

CASES = [
    ("feature_drift_by_day", MON.FEATURE_DRIFT_BY_DAY_SQL),
    ("late_arrival_profile", MON.LATE_ARRIVAL_PROFILE_SQL),
    ("alert_incidents", MON.ALERT_INCIDENTS_SQL),
    ("threshold_sweep", MON.THRESHOLD_SWEEP_SQL),
    ("detection_rate_by_sensor_day", MON.DETECTION_RATE_BY_SENSOR_DAY_SQL),
    ("detection_delay", MON.DETECTION_DELAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(MON, name)(spark, root), sql, root)


def test_gap_between_distributions(spark):
    trained = spark.createDataFrame([("a", x, 1) for x in (1.0, 2.0, 3.0, 6.0)] + [("c", 1.0, 1)], "feature string, value double, n long")
    seen = spark.createDataFrame([("a", 1, 2.0, 2), ("a", 1, 6.0, 2), ("a", 2, None, 0), ("b", 1, 5.0, 3), ("a", 3, 9.0, 1), ("a", 4, 0.5, 1)], "feature string, day int, value double, n long")
    found = {(r.feature, r.day): (r.n, r.gap) for r in DIST.largest_gaps(trained, seen, ["feature"], ["day"], "value").collect()}
    assert found == {("a", 1): (4, 0.25), ("a", 2): (0, None), ("b", 1): (3, None), ("a", 3): (1, 1.0), ("a", 4): (1, 1.0)}


def test_one_group_spreads_over_ranges(spark):
    """Running totals of one large group and a null one, with values dealt over all ranges."""
    counts = spark.range(5000).selectExpr("if(id % 10 = 0, null, 1) as g", "(id * 7919) % 5000 as v", "id % 3 as n")
    rows = DIST.running_totals(counts, ["g"], "v", ["n"]).collect()
    for g in (None, 1):
        own, total = sorted((r for r in rows if r.g == g), key=lambda r: r.v), 0
        for r in own:
            total += r.n
            assert r.through_n == total
        assert {r.total_n for r in own} == {total}
    assert len(rows) == 5000


def test_runs_cross_slices_and_end_with_a_pause(spark):
    midnight = dt.datetime(2026, 3, 3)
    minutes = [-95, -60, -30, 0, 30, 61, 61, 91]
    events = spark.createDataFrame([(None, midnight + dt.timedelta(minutes=m)) for m in minutes], "sensor int, at timestamp")
    found = sorted(((r.started_at - midnight).total_seconds() / 60, (r.ended_at - midnight).total_seconds() / 60, r.records) for r in MON.runs(events, ["sensor"], "at", 30, slice_hours=1).collect())
    assert found == [(-95, -95, 1), (-60, 30, 4), (61, 91, 3)]


def test_forest_beside_the_deployed_detector(spark, sf_small):
    rows = MON.compare_with_deployed(spark, sf_small).collect()
    assert all(r.deployed_correct - r.only_deployed == r.forest_correct - r.only_forest and r.pairs >= r.forest_correct for r in rows)
    trained = {r.record_id for r in read_table(spark, sf_small, "conn_train").select("record_id").collect()}
    pairs = Counter((r.model_version, r.actual) for r in D.evaluation_pairs(spark, sf_small, version=None).collect() if r.record_id not in trained)
    assert {(r.model_version, r.actual): r.pairs for r in rows} == pairs


def test_archive_grows_by_delivery(spark, sf_tiny, tmp_path, monkeypatch):
    """Deliveries in two steps, one of them loaded again and one stopped before it is committed."""
    rows, folder = read_table(spark, sf_tiny, "conn_test"), str(tmp_path / "archive")
    early = rows.where("received_at < '2026-03-12'")
    AR.add_deliveries(early, folder)
    first = AR.delivery_report(spark, folder).collect()
    AR.add_deliveries(early, folder)
    assert sorted(AR.delivery_report(spark, folder).collect()) == sorted(first)
    with monkeypatch.context() as patched:
        patched.setattr(AR.W, "commit", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            AR.add_deliveries(rows.where("received_at < '2026-03-20'"), folder)
    AR.add_deliveries(rows, folder)
    assert_same_rows(AR.delivery_report(spark, folder), AR.UPDATE_CAPTURE_ARCHIVE_SQL, sf_tiny)
    archived = AR.archived(spark, folder).select(*rows.columns)
    assert archived.count() == rows.distinct().count() and archived.exceptAll(rows.distinct()).isEmpty()
