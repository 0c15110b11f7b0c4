"""Reports for people who run the detector: drift, late records, incidents and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.functions import rules as R
from flowsentry.operators import distributions as DIST
from flowsentry.operators import families as FAM
from flowsentry.operators import filtering as FIL
from flowsentry.operators import forest as FR
from flowsentry.operators import metrics as M
from flowsentry.operators import scaling as SC
from flowsentry.plans import detector as D
from flowsentry.plans import jobs as J
from flowsentry.plans import sqltext as Q
from flowsentry.plans.traffic import valid_with_flags
from flowsentry.sources.tables import read_table

INCIDENT_PAUSE_MINUTES = 30
LATE_AFTER_SECONDS = 3600
LATENESS_PERCENTILES = (50, 90, 99)
#: Thresholds 0.05, 0.10 to 0.95.
THRESHOLD_STEPS = 20


# ---------------------------------------------------------------- drift

def value_counts(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """(feature, *keys, value, n): how often each value occurs; missing values give a row that counts none."""
    values = [F.struct(F.lit(f).alias("feature"), v.alias("value")) for f, v in zip(features, SC.numeric_values(df, features))]
    return df.select(*keys, F.inline(F.array(*values))).groupBy("feature", *keys, "value").agg(F.count("value").alias("n"))


def feature_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per capture day and numeric feature: the largest gap between the day's distribution and that of the training capture."""
    test = valid_with_flags(spark, root, "conn_test").withColumn("capture_day", F.to_date("captured_at"))
    trained = value_counts(valid_with_flags(spark, root, "conn_train"), S.NUMERIC_FEATURES, [])
    gaps = DIST.largest_gaps(trained, value_counts(test, S.NUMERIC_FEATURES, ["capture_day"]), ["feature"], ["capture_day"], "value")
    return gaps.select("capture_day", "feature", F.col("n").alias("test_values"), F.col("gap").alias("drift"))


def _drift_sql() -> str:
    long = lambda table, day: " UNION ALL ".join(f"SELECT '{f}' AS feature, {day} AS d, {Q.numeric_value(f)} AS x FROM {table}" for f in S.NUMERIC_FEATURES)
    return f"""
WITH v AS ({Q.valid_rows('conn_train')}), t AS ({Q.valid_rows('conn_test')}),
     tr AS ({long('v', 'NULL')}), te AS ({long('t', 'CAST(captured_at AS DATE)')}),
     trc AS (SELECT feature, x, count(*) AS n FROM tr WHERE x IS NOT NULL GROUP BY ALL),
     tec AS (SELECT feature, d, x, count(*) AS n FROM te WHERE x IS NOT NULL GROUP BY ALL),
     days AS (SELECT feature, d, count(x) AS test_values FROM te GROUP BY ALL),
     points AS (SELECT feature, d, x, 0 AS a, n AS b FROM tec UNION ALL
                SELECT c.feature, y.d, c.x, c.n, 0 FROM trc c JOIN days y USING (feature)),
     merged AS (SELECT feature, d, x, sum(a) AS a, sum(b) AS b FROM points GROUP BY ALL),
     run AS (SELECT feature, d, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER g AS ta, sum(b) OVER g AS tb
             FROM merged WINDOW w AS (PARTITION BY feature, d ORDER BY x), g AS (PARTITION BY feature, d))
SELECT y.d AS capture_day, y.feature, y.test_values::BIGINT AS test_values,
       (SELECT max(abs(a / nullif(ta, 0) - b / nullif(tb, 0))) FROM run r WHERE r.feature = y.feature AND r.d = y.d) AS drift
FROM days y
"""


FEATURE_DRIFT_BY_DAY_SQL = _drift_sql()


# ---------------------------------------------------------------- late records

def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: records, those that arrived more than an hour after capture, and percentiles of the delay in seconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("captured_at")
    records = read_table(spark, root, "conn_test").select("record_id", "sensor_id", delay.alias("micros")).distinct()
    counts = (records.groupBy("sensor_id", "micros").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("late_records", F.when(F.col("micros") > LATE_AFTER_SECONDS * 1_000_000, F.col("n")).otherwise(0)))
    # The smallest delay that at least q percent of the records don't exceed.
    ranks = {f"p{q}": lambda n, q=q: F.ceil(n * q / 100) for q in LATENESS_PERCENTILES}
    profile = DIST.values_at_ranks(counts, ["sensor_id"], "micros", ranks, also=["late_records"])
    return profile.select("sensor_id", F.col("n").alias("records"), "late_records", (F.col("late_records") / F.col("n")).alias("late_share"),
                          *((F.col(p) / 1e6).alias(p) for p in ranks))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT record_id, sensor_id, epoch_us(received_at) - epoch_us(captured_at) AS us FROM conn_test)
SELECT sensor_id, count(*)::BIGINT AS records, count(*) FILTER (WHERE us > {LATE_AFTER_SECONDS * 1_000_000})::BIGINT AS late_records,
       (count(*) FILTER (WHERE us > {LATE_AFTER_SECONDS * 1_000_000}))::DOUBLE / count(*) AS late_share,
       {", ".join(f"list_sort(list(us))[CAST(ceil(count(*) * {q} / 100.0) AS BIGINT)] / 1e6 AS p{q}" for q in LATENESS_PERCENTILES)}
FROM r GROUP BY sensor_id
"""


# ---------------------------------------------------------------- incidents

def runs(events: DataFrame, keys: list[str], at: str, pause_minutes: int, slice_hours: int = 6) -> DataFrame:
    """(*keys, started_at, ended_at, records): events of one key without a pause longer than ``pause_minutes``.

    A key's events are first joined into runs within slices of time, so a busy
    key spreads over many tasks.  A slice gives few runs, however many events
    it holds, and these are stitched together where no pause lies between them.
    """
    pause = pause_minutes * 60 * 1_000_000

    def joined(df: DataFrame, parts: list[str], records: F.Column) -> DataFrame:
        """Merge rows (started_at, ended_at) that follow each other without a pause."""
        order = Window.partitionBy(*parts).orderBy("started_at", "ended_at")
        gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
        number = F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return (df.withColumn("_new", F.when(gap <= pause, 0).otherwise(1)).withColumn("_run", number)
                .groupBy(*parts, "_run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), records.alias("records")).drop("_run"))

    points = events.select(*keys, F.col(at).alias("started_at"), F.col(at).alias("ended_at"), F.floor(F.unix_seconds(at) / (3600 * slice_hours)).alias("_slice"))
    in_slices = joined(points, [*keys, "_slice"], F.count(F.lit(1)))
    return joined(in_slices, keys, F.sum("records"))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of one class on one sensor, joined into incidents that end with a pause of more than 30 minutes.

    Several alerts of one record and class count as one.
    """
    alerts = D.distinct_scores(read_table(spark, root, "detector_scores")).where(F.col("predicted") != "normal").select("record_id", "predicted").distinct()
    records = read_table(spark, root, "conn_test").select("record_id", "sensor_id", "captured_at").distinct()
    return runs(alerts.join(records, "record_id"), ["sensor_id", "predicted"], "captured_at", INCIDENT_PAUSE_MINUTES)


ALERT_INCIDENTS_SQL = f"""
WITH s AS (SELECT DISTINCT record_id, {Q.cascade_case()} AS predicted FROM detector_scores WHERE probs IS NOT NULL),
     a AS (SELECT s.record_id, s.predicted, c.sensor_id, c.captured_at FROM s
           JOIN (SELECT DISTINCT record_id, sensor_id, captured_at FROM conn_test) c USING (record_id) WHERE s.predicted <> 'normal'),
     g AS (SELECT *, CASE WHEN captured_at - lag(captured_at) OVER w <= INTERVAL {INCIDENT_PAUSE_MINUTES} MINUTE THEN 0 ELSE 1 END AS new
           FROM a WINDOW w AS (PARTITION BY sensor_id, predicted ORDER BY captured_at, record_id)),
     n AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id, predicted ORDER BY captured_at, record_id) AS run FROM g)
SELECT sensor_id, predicted, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*)::BIGINT AS records
FROM n GROUP BY sensor_id, predicted, run
"""


# ---------------------------------------------------------------- thresholds

def threshold_grid(pairs: DataFrame, steps: int = THRESHOLD_STEPS, classes: list[str] | None = None) -> DataFrame:
    """Accuracy and the DoS and Probe rates of ``pairs`` (model_version, actual, probs) for a grid of thresholds.

    A pair is counted once, in the cell of the highest thresholds that its two
    probabilities reach.  What a pair of thresholds decides is a sum over the
    cells on one side of them, so running totals over the two axes of the small
    cell table give all combinations.
    """
    classes = S.CLASS_ORDER if classes is None else classes
    likeliest = R.argmax_class(F.col("probs"), classes)
    thresholds = F.array(*(F.lit(k / steps) for k in range(1, steps)))
    reached = lambda name: F.size(F.filter(thresholds, lambda t: t <= F.try_element_at("probs", F.lit(classes.index(name) + 1))))
    dos, probe, right = F.col("actual") == "DoS", F.col("actual") == "Probe", F.col("actual") == F.col("likeliest")
    measures = {"n": F.lit(True), "dos": dos, "probe": probe, "right": right, "said_dos": F.col("likeliest") == "DoS", "said_probe": F.col("likeliest") == "Probe",
                "right_dos": right & dos, "right_probe": right & probe}
    counted = (pairs.select("model_version", "actual", likeliest.alias("likeliest"), reached("DoS").alias("d"), reached("Probe").alias("p"))
               .groupBy("model_version", "d", "p").agg(*(F.count_if(c).alias(m) for m, c in measures.items())))
    axis = F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
    cells = counted.select("model_version").distinct().withColumn("d", axis).withColumn("p", axis).join(counted, ["model_version", "d", "p"], "left").fillna(0)
    # After both sums a cell holds what reaches neither the next DoS nor the next Probe threshold.
    along_d = Window.partitionBy("model_version", "p").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    along_p = Window.partitionBy("model_version", "d").orderBy("p")
    cells = cells.select("model_version", "d", "p", *(F.sum(m).over(along_d).alias(m) for m in measures))
    cells = cells.select("model_version", "d", "p", *(F.sum(m).over(along_p.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(m) for m in measures),
                         *(F.sum(m).over(Window.partitionBy("model_version", "d")).alias(f"below_{m}") for m in ("n", "dos", "probe")))
    total = Window.partitionBy("model_version")
    cells = cells.select("*", *(F.max(f"below_{m}").over(total).alias(f"all_{m}") for m in ("n", "dos", "probe")))
    c = F.col
    dos_hits = c("all_dos") - c("below_dos")
    probe_hits = c("below_probe") - c("probe")
    dos_right, probe_right = dos_hits + c("right_dos"), probe_hits + c("right_probe")
    dos_said = c("all_n") - c("below_n") + c("said_dos")
    probe_said = c("below_n") - c("n") + c("said_probe")
    return cells.where((c("d") < steps - 1) & (c("p") < steps - 1)).select(
        "model_version", ((c("d") + 1) / steps).alias("dos_threshold"), ((c("p") + 1) / steps).alias("probe_threshold"),
        M.ratio(dos_hits + probe_hits + c("right"), c("all_n")).alias("accuracy"),
        M.ratio(dos_right, c("all_dos")).alias("dos_detection_rate"), M.ratio(dos_said - dos_right, c("all_n") - c("all_dos")).alias("dos_false_alarm_rate"),
        M.ratio(probe_right, c("all_probe")).alias("probe_detection_rate"), M.ratio(probe_said - probe_right, c("all_n") - c("all_probe")).alias("probe_false_alarm_rate"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """What other DoS and Probe thresholds would have made of the stored scores, for each model version."""
    scores = read_table(spark, root, "detector_scores").where(F.col("probs").isNotNull()).dropDuplicates(["score_id"]).select("record_id", "model_version", "probs")
    records = D.valid_records(read_table(spark, root, "conn_test")).select("record_id", F.col("family").alias("actual"))
    return threshold_grid(scores.join(records, "record_id").select("model_version", "actual", "probs"))


def _sweep_sql() -> str:
    most = Q.argmax_case("probs")
    rate = lambda part, whole: f"CASE WHEN count(*) FILTER (WHERE {whole}) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE {part} AND {whole}))::DOUBLE / count(*) FILTER (WHERE {whole}) END"
    return f"""
WITH s AS (SELECT DISTINCT score_id, record_id, model_version, probs FROM detector_scores WHERE probs IS NOT NULL),
     r AS (SELECT DISTINCT record_id, {Q.family_case()} AS actual FROM conn_test WHERE {Q.VALID}),
     g AS (SELECT i / 20.0::DOUBLE AS t FROM range(1, 20) x(i)),
     p AS (SELECT model_version, actual, a.t AS dos_threshold, b.t AS probe_threshold,
                  CASE WHEN probs[1] >= a.t THEN 'DoS' WHEN probs[2] >= b.t THEN 'Probe' ELSE {most} END AS predicted
           FROM s JOIN r USING (record_id), g a, g b)
SELECT model_version, dos_threshold, probe_threshold, (count(*) FILTER (WHERE actual = predicted))::DOUBLE / count(*) AS accuracy,
       {rate("predicted = 'DoS'", "actual = 'DoS'")} AS dos_detection_rate, {rate("predicted = 'DoS'", "actual <> 'DoS'")} AS dos_false_alarm_rate,
       {rate("predicted = 'Probe'", "actual = 'Probe'")} AS probe_detection_rate, {rate("predicted = 'Probe'", "actual <> 'Probe'")} AS probe_false_alarm_rate
FROM p GROUP BY ALL
"""


THRESHOLD_SWEEP_SQL = _sweep_sql()


# ---------------------------------------------------------------- sensors

def detection_rate_by_sensor_day(spark: SparkSession, root: str) -> DataFrame:
    """Attacks and detected ones per sensor and capture day, beside the sensor's rate over all days."""
    scores = D.distinct_scores(read_table(spark, root, "detector_scores").where(F.col("model_version") == D.EVALUATED_VERSION)).select("score_id", "record_id", "predicted")
    valid = FAM.map_attack_family(FIL.filter_valid_connections(read_table(spark, root, "conn_test")))
    attacks = (valid.where(F.col("family").isin(*(f for f in S.ATTACK_FAMILIES if f != "normal")))
               .select("record_id", "sensor_id", F.to_date("captured_at").alias("capture_day"), "family").distinct())
    days = (scores.join(attacks, "record_id").groupBy("sensor_id", "capture_day")
            .agg(F.count(F.lit(1)).alias("attacks"), F.count_if(F.col("predicted") == F.col("family")).alias("detected")))
    sensor = Window.partitionBy("sensor_id")
    return days.select("sensor_id", "capture_day", "attacks", "detected", (F.col("detected") / F.col("attacks")).alias("detection_rate"),
                       (F.sum("detected").over(sensor) / F.sum("attacks").over(sensor)).alias("sensor_rate"))


DETECTION_RATE_BY_SENSOR_DAY_SQL = f"""
WITH s AS (SELECT DISTINCT score_id, record_id, {Q.cascade_case()} AS predicted FROM detector_scores
           WHERE probs IS NOT NULL AND model_version = '{D.EVALUATED_VERSION}'),
     r AS (SELECT DISTINCT record_id, sensor_id, captured_at, {Q.family_case()} AS actual FROM conn_test WHERE {Q.VALID}),
     p AS (SELECT * FROM s JOIN r USING (record_id) WHERE actual IN ('DoS', 'Probe', 'R2L', 'U2R')),
     d AS (SELECT sensor_id, CAST(captured_at AS DATE) AS capture_day, count(*) AS attacks, count(*) FILTER (WHERE actual = predicted) AS detected
           FROM p GROUP BY ALL)
SELECT sensor_id, capture_day, attacks::BIGINT AS attacks, detected::BIGINT AS detected, detected::DOUBLE / attacks AS detection_rate,
       (sum(detected) OVER (PARTITION BY sensor_id))::DOUBLE / sum(attacks) OVER (PARTITION BY sensor_id) AS sensor_rate
FROM d
"""


# ---------------------------------------------------------------- delay

def detection_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and attack name: when the attack began, when the detector first raised an alert, and what passed before."""
    valid = FAM.map_attack_family(FIL.filter_valid_connections(read_table(spark, root, "conn_test")))
    attacks = valid.where(F.col("family").isin(*(f for f in S.ATTACK_FAMILIES if f != "normal"))).select("record_id", "sensor_id", "label", "captured_at").distinct()
    alerts = (D.distinct_scores(read_table(spark, root, "detector_scores")).where(F.col("predicted") != "normal")
              .groupBy("record_id").agg(F.min("scored_at").alias("alert_at")))
    seen = attacks.join(alerts, "record_id", "left")
    # Attacks are counted by minute first, so that a long attack doesn't meet in one task.
    minutes = seen.groupBy("sensor_id", "label", F.date_trunc("minute", "captured_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("attacks"), F.min("captured_at").alias("first"), F.min("alert_at").alias("alert"))
    first = minutes.groupBy("sensor_id", "label").agg(F.sum("attacks").alias("attacks"), F.min("first").alias("first_captured_at"), F.min("alert").alias("first_alert_at"))
    key = lambda a, b: F.col(f"{a}.sensor_id").eqNullSafe(F.col(f"{b}.sensor_id")) & (F.col(f"{a}.label") == F.col(f"{b}.label"))
    before = (attacks.alias("a").join(W.broadcast_if_small(first).alias("f"), key("a", "f"))
              .groupBy("f.sensor_id", "f.label", "f.attacks", "first_captured_at", "first_alert_at")
              .agg(F.count_if(F.col("first_alert_at").isNull() | (F.col("a.captured_at") < F.col("first_alert_at"))).alias("before_alert")))
    return before.select("sensor_id", "label", "attacks", "first_captured_at", "first_alert_at",
                         ((F.unix_micros("first_alert_at") - F.unix_micros("first_captured_at")) / 1e6).alias("delay_seconds"), "before_alert")


DETECTION_DELAY_SQL = f"""
WITH a AS (SELECT * FROM (SELECT DISTINCT record_id, sensor_id, label, captured_at, {Q.family_case()} AS family FROM conn_test WHERE {Q.VALID}) x
           WHERE family IN ('DoS', 'Probe', 'R2L', 'U2R')),
     s AS (SELECT record_id, min(scored_at) AS alert_at FROM (SELECT record_id, scored_at, {Q.cascade_case()} AS predicted FROM detector_scores WHERE probs IS NOT NULL) y
           WHERE predicted <> 'normal' GROUP BY record_id),
     f AS (SELECT sensor_id, label, count(*) AS attacks, min(captured_at) AS first_captured_at, min(alert_at) AS first_alert_at FROM a LEFT JOIN s USING (record_id) GROUP BY ALL)
SELECT sensor_id, label, attacks::BIGINT AS attacks, first_captured_at, first_alert_at, (epoch_us(first_alert_at) - epoch_us(first_captured_at)) / 1e6 AS delay_seconds,
       (SELECT count(*) FROM a WHERE a.sensor_id IS NOT DISTINCT FROM f.sensor_id AND a.label = f.label AND (first_alert_at IS NULL OR a.captured_at < first_alert_at))::BIGINT AS before_alert
FROM f
"""


# ---------------------------------------------------------------- successor

def compare_with_deployed(spark: SparkSession, root: str) -> DataFrame:
    """The trained forest and each deployed version on the same connections, none of them from the training capture."""
    pairs = D.evaluation_pairs(spark, root, version=None).select("record_id", "model_version", "actual", "predicted")
    pairs = pairs.join(read_table(spark, root, "conn_train").select("record_id").distinct(), "record_id", "left_anti")
    model = FR.DetectorModel.load(spark, f"{J.train_stage(spark, root)}/model")
    # Copies of a record get the same class, so they are dropped once only the class is left of them.
    forest = (model.predict(valid_with_flags(spark, root, "conn_test"))
              .select("record_id", R.threshold_class(F.col("probs"), model.classes).alias("forest")).dropDuplicates(["record_id"]))
    deployed, own = F.col("predicted") == F.col("actual"), F.col("forest") == F.col("actual")
    return (pairs.join(forest, "record_id").groupBy("model_version", "actual")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(deployed).alias("deployed_correct"), F.count_if(own).alias("forest_correct"),
                 F.count_if(deployed & ~own).alias("only_deployed"), F.count_if(own & ~deployed).alias("only_forest")))
