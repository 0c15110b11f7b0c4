"""Feature jobs: scaler and encoder fitting, assembly and information-gain ranking.

All fitting uses the valid training rows with their four flags (the "fit
rows").  Fitted state is written to the workspace as small tables so that
scoring jobs can reload it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import schema as S
from flowsentry import session as W
from flowsentry.operators import assembly as ASM
from flowsentry.operators import columns as COL
from flowsentry.operators import encoding as ENC
from flowsentry.operators import gain as G
from flowsentry.operators import ordering as ORD
from flowsentry.operators import scaling as SC
from flowsentry.operators.selector import FeatureSelector
from flowsentry.plans import jobs as J
from flowsentry.plans import sqltext as Q
from flowsentry.plans.traffic import valid_with_flags

NUM = S.NUMERIC_FEATURES
CAT = S.CATEGORICAL_FIELDS
TOP_K = 25
BLOCK_SIZE = 10_000


def fit_rows(spark: SparkSession, root: str) -> DataFrame:
    return valid_with_flags(spark, root, "conn_train")


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    return valid_with_flags(spark, root, "conn_test")


def _state_dir(spark: SparkSession, root: str) -> str:
    return W.workspace_for(spark, root) + "/fitted"


# ---------------------------------------------------------------- scalers

def zscore_fit(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population sd of each numeric feature over the fit rows; saved as fitted state."""
    table = SC.stats_table(fit_rows(spark, root), NUM)
    stats = SC.NumericStats.from_rows([r.asDict() for r in table.collect()])
    SC.stats_as_dataframe(spark, stats).coalesce(1).write.mode("overwrite").parquet(
        _state_dir(spark, root) + "/zscore")
    return SC.stats_as_dataframe(spark, stats).select("feature", "position", "n", "mean", "sd")


def _stats_cte(table: str = "v") -> str:
    parts = []
    for i, f in enumerate(NUM):
        x = Q.numeric_value(f)
        parts.append(f"avg({x}) AS a{i}, CASE WHEN min({x}) = max({x}) THEN 0.0 ELSE stddev_pop({x}) END AS s{i}, "
                     f"count({x}) AS n{i}, min({x}) AS lo{i}, max({x}) AS hi{i}")
    return f"SELECT {', '.join(parts)} FROM {table}"


ZSCORE_FIT_SQL = (f"WITH v AS ({Q.valid_rows('conn_train')}), st AS ({_stats_cte()}) "
                  + " UNION ALL ".join(f"SELECT '{f}' AS feature, {i + 1} AS position, n{i}::BIGINT AS n, "
                                       f"a{i} AS mean, s{i} AS sd FROM st" for i, f in enumerate(NUM)))


def zscore_scale(spark: SparkSession, root: str) -> DataFrame:
    """z_<feature> of each fit row with statistics fitted on the fit rows."""
    df = fit_rows(spark, root)
    stats = SC.fit_numeric_stats(df, NUM)
    return df.select("record_id", *SC.zscore_columns(df, stats))


def _z_select(table: str) -> str:
    cols = ", ".join(f"({Q.numeric_value(f)} - a{i}) / CASE WHEN s{i} = 0 THEN 1.0 ELSE s{i} END AS z_{f}"
                     for i, f in enumerate(NUM))
    return f"SELECT record_id, {cols} FROM {table}, st"


ZSCORE_SCALE_SQL = f"WITH v AS ({Q.valid_rows('conn_train')}), st AS ({_stats_cte()}) {_z_select('v')}"


def zscore_apply(spark: SparkSession, root: str) -> DataFrame:
    """z_<feature> of each valid test row with statistics fitted on the training fit rows."""
    stats = SC.fit_numeric_stats(fit_rows(spark, root), NUM)
    df = test_rows(spark, root)
    return df.select("record_id", *SC.zscore_columns(df, stats))


ZSCORE_APPLY_SQL = (f"WITH v AS ({Q.valid_rows('conn_train')}), t AS ({Q.valid_rows('conn_test')}), "
                    f"st AS ({_stats_cte()}) {_z_select('t')}")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """mm_<feature> of each fit row by the fit rows' range; the range is saved as fitted state."""
    df = fit_rows(spark, root)
    stats = SC.fit_numeric_stats(df, NUM)
    SC.stats_as_dataframe(spark, stats).select("feature", "position", "min", "max").coalesce(1) \
        .write.mode("overwrite").parquet(_state_dir(spark, root) + "/minmax")
    return df.select("record_id", *SC.minmax_columns(df, NUM, stats.min, stats.max))


def _mm_select(table: str) -> str:
    cols = ", ".join(f"CASE WHEN lo{i} = hi{i} THEN CASE WHEN {Q.numeric_value(f)} IS NULL THEN NULL ELSE 0.0 END "
                     f"ELSE ({Q.numeric_value(f)} - lo{i}) / (hi{i} - lo{i}) END AS mm_{f}"
                     for i, f in enumerate(NUM))
    return f"SELECT record_id, {cols} FROM {table}, st"


MINMAX_SCALE_SQL = f"WITH v AS ({Q.valid_rows('conn_train')}), st AS ({_stats_cte()}) {_mm_select('v')}"


def minmax_scale_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """mm_<feature> of each valid test row by the test rows' own range."""
    df = test_rows(spark, root)
    return df.select("record_id", *SC.minmax_by_own_range(df, NUM))


MINMAX_SCALE_PER_DATASET_SQL = (f"WITH v AS ({Q.valid_rows('conn_test')}), st AS ({_stats_cte()}) "
                                f"{_mm_select('v')}")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and missing count of each numeric feature over the fit rows."""
    return SC.exact_medians(fit_rows(spark, root), NUM).select("feature", "missing", "median")


def _long_cte(table: str = "v") -> str:
    return " UNION ALL ".join(f"SELECT {i + 1} AS position, {Q.numeric_value(f)} AS x, family, received_at, "
                              f"record_id FROM {table}" for i, f in enumerate(NUM))


IMPUTE_MEDIAN_SQL = (f"WITH v AS ({Q.valid_rows('conn_train')}), l AS ({_long_cte()}), "
                     f"nm AS (SELECT * FROM (VALUES {', '.join(f'({i + 1}, {chr(39)}{f}{chr(39)})' for i, f in enumerate(NUM))}) t(position, feature)) "
                     "SELECT nm.feature, count(*) FILTER (WHERE x IS NULL)::BIGINT AS missing, median(x) AS median "
                     "FROM l JOIN nm USING (position) GROUP BY nm.feature")


def approx_impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median (rank error at most 1/10000 of the rows) and exact missing count per feature."""
    return SC.approx_medians(fit_rows(spark, root), NUM).select("feature", "missing", "median")


# ---------------------------------------------------------------- encoder

def one_hot_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted categories of protocol_type, service and flag in the fit rows; saved as fitted state."""
    vocab = ENC.fit_vocabulary(fit_rows(spark, root), CAT)
    out = ENC.vocabulary_as_dataframe(spark, vocab)
    out.coalesce(1).write.mode("overwrite").parquet(_state_dir(spark, root) + "/vocabulary")
    return out


def _vocab_cte(table: str = "v") -> str:
    parts = " UNION ".join(f"SELECT {i} AS ci, '{c}' AS source_column, {c} AS category FROM {table}"
                           for i, c in enumerate(CAT))
    return (f"SELECT CASE WHEN category IS NULL THEN source_column || '_nan' ELSE source_column || '_' || category END "
            f"AS feature_name, source_column, category, "
            f"CAST(row_number() OVER (ORDER BY ci, category IS NULL, category COLLATE \"binary\") AS INTEGER) AS position "
            f"FROM ({parts}) d")


ONE_HOT_VOCABULARY_SQL = f"WITH v AS ({Q.valid_rows('conn_train')}) {_vocab_cte()}"


def one_hot_apply(spark: SparkSession, root: str) -> DataFrame:
    """Names of the active one-hot categories of each valid test row under the training vocabulary."""
    vocab = ENC.fit_vocabulary(fit_rows(spark, root), CAT)
    return test_rows(spark, root).select("record_id", ENC.active_features(vocab).alias("active"))


ONE_HOT_APPLY_SQL = (
    f"WITH v AS ({Q.valid_rows('conn_train')}), t AS ({Q.valid_rows('conn_test')}), voc AS ({_vocab_cte()}) "
    "SELECT record_id, list_filter([" + ", ".join(
        f"(SELECT feature_name FROM voc WHERE source_column = '{c}' AND category IS NOT DISTINCT FROM t.{c})"
        for c in CAT) + "], lambda x: x IS NOT NULL) AS active FROM t")


def unseen_categories_in_test(spark: SparkSession, root: str) -> DataFrame:
    """Category values of valid test rows missing from the training vocabulary, with row counts."""
    vocab = ENC.vocabulary_table(fit_rows(spark, root), CAT)
    return ENC.unseen_categories(test_rows(spark, root), vocab, CAT)


UNSEEN_CATEGORIES_IN_TEST_SQL = (
    f"WITH v AS ({Q.valid_rows('conn_train')}), t AS ({Q.valid_rows('conn_test')}), voc AS ({_vocab_cte()}), "
    "tv AS (" + " UNION ALL ".join(f"SELECT '{c}' AS source_column, {c} AS value FROM t" for c in CAT) + ") "
    "SELECT source_column, value, count(*)::BIGINT AS rows FROM tv WHERE NOT EXISTS "
    "(SELECT 1 FROM voc WHERE voc.source_column = tv.source_column AND voc.category IS NOT DISTINCT FROM tv.value) "
    "GROUP BY source_column, value")


# ---------------------------------------------------------------- assembly

def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """record_id, family and the 84 + V feature array of each fit row; the feature names are stored alongside."""
    df = fit_rows(spark, root)
    enc = ASM.FeatureEncoder.fit(df, with_medians=False)
    base, arr = enc.features(df)
    names = [dict(position=i + 1, feature=n) for i, n in enumerate(enc.feature_names())]
    spark.createDataFrame(names, "position int, feature string").coalesce(1) \
        .write.mode("overwrite").parquet(_state_dir(spark, root) + "/feature_order")
    return base.select("record_id", "family", arr.alias("features"))


# ---------------------------------------------------------------- information gain

def feature_scores(spark: SparkSession, root: str, block_size: int | None = None) -> DataFrame:
    """All 84 scored features with label entropy, conditional entropy and the three gains."""
    df = fit_rows(spark, root)
    keys = None
    if block_size is not None:
        narrow = df.select("received_at", "record_id", "family", *[F.col(f"`{f}`") for f in NUM])
        df = ORD.row_positions(narrow, ["received_at", "record_id"], position_col="_pos") \
            .withColumn("_block", F.floor(F.col("_pos") / F.lit(block_size)))
        keys = ["_block"]
    table, _ = G.filled_contingency(df, NUM, keys)
    # One row per scored feature, written once for all reports that are made of it.
    return W.lineage_cut(G.with_combined(G.scored_features(G.feature_gains(table, NUM), len(NUM))))


def label_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Rows, families present and entropy of the family distribution of the fit rows."""
    counts = fit_rows(spark, root).groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).cast("int").alias("classes"),
                      F.collect_list("n").alias("_ns")) \
        .select("rows", "classes",
                F.aggregate("_ns", F.lit(0.0), lambda acc, n: acc - (n / F.col("rows")) *
                            F.log2(n / F.col("rows") + F.lit(G.EPS))).alias("entropy"))


LABEL_ENTROPY_SQL = (f"WITH v AS ({Q.valid_rows('conn_train')}), c AS (SELECT family, count(*) AS n FROM v GROUP BY family) "
                     "SELECT sum(n)::BIGINT AS rows, count(*)::INTEGER AS classes, "
                     "-sum(n / (SELECT sum(n) FROM c) * log2(n / (SELECT sum(n) FROM c) + 1e-10)) AS entropy FROM c")


def weighted_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of family shares after weighting each by its balanced class weight and renormalising."""
    from flowsentry.operators import families as FAM
    w = FAM.balanced_class_weights(fit_rows(spark, root))
    return w.agg(F.count(F.lit(1)).cast("int").alias("classes"),
                 F.collect_list(F.col("rows") * F.col("weight")).alias("_m")) \
        .select("classes", F.aggregate("_m", F.lit(0.0), lambda acc, m: acc + m).alias("_t"), "_m") \
        .select("classes", F.aggregate("_m", F.lit(0.0), lambda acc, m: acc - (m / F.col("_t")) *
                                       F.log2(m / F.col("_t") + F.lit(G.EPS))).alias("weighted_entropy"))


WEIGHTED_ENTROPY_SQL = (
    f"WITH v AS ({Q.valid_rows('conn_train')}), c AS (SELECT family, count(*) AS n FROM v GROUP BY family), "
    "w AS (SELECT family, n * ((SELECT sum(n) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n)) AS m FROM c) "
    "SELECT count(*)::INTEGER AS classes, -sum(m / (SELECT sum(m) FROM w) * log2(m / (SELECT sum(m) FROM w) + 1e-10)) "
    "AS weighted_entropy FROM w")


def conditional_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of the family given each scored feature's value."""
    return feature_scores(spark, root).select("feature", "position", "conditional_entropy")


def information_gain(spark: SparkSession, root: str) -> DataFrame:
    """Exact information gain of the family for each of the 84 scored features."""
    return feature_scores(spark, root).select("feature", "position", "information_gain")


def information_gain_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Gain with entropy taken within blocks of 10,000 rows in (received_at, record_id) order."""
    return feature_scores(spark, root, BLOCK_SIZE).select(
        "feature", "position", F.col("information_gain").alias("information_gain_blocked"))


def one_vs_rest_gain(spark: SparkSession, root: str) -> DataFrame:
    """Gain of each scored feature against the binary DoS and Probe targets."""
    return feature_scores(spark, root).select("feature", "position", "dos_importance", "probe_importance")


def combined_feature_score(spark: SparkSession, root: str) -> DataFrame:
    """sqrt(max(ig, 0) * (dos + 0.001) * (probe + 0.001)) for each scored feature."""
    return feature_scores(spark, root).select("feature", "position", "combined_score")


def top_k_features(spark: SparkSession, root: str) -> DataFrame:
    """The 25 best features by combined score.

    The ranked names are written to the workspace, with the train and
    validation rows reduced to those features (in rank order), partitioned
    by split.
    """
    folder = W.workspace_for(spark, root) + "/selection"
    top = G.top_k(feature_scores(spark, root), "combined_score", TOP_K).select("rank", "feature", "combined_score")
    top.orderBy("rank").coalesce(1).write.mode("overwrite").parquet(f"{folder}/selected_features")
    chosen = [r["feature"] for r in spark.read.parquet(f"{folder}/selected_features").orderBy("rank").collect()]
    prepared = J.training_stage(spark, root)
    names = [r["feature"] for r in spark.read.parquet(f"{prepared}/encoder/feature_order").orderBy("position").collect()]
    rows = spark.read.parquet(f"{prepared}/features").where(F.col("split").isin("train", "val"))
    reduced = COL.selected_from_array(rows, names, chosen, keep=["record_id", "split", "family"])
    reduced.write.mode("overwrite").partitionBy("split").parquet(f"{folder}/reduced")
    return spark.read.parquet(f"{folder}/selected_features").select("rank", "feature", "combined_score")


def _selector_folder(spark: SparkSession, root: str) -> str:
    return W.workspace_for(spark, root) + "/selection/select_k_best"


def select_k_best(spark: SparkSession, root: str) -> DataFrame:
    """The 25 features with the highest plain gain, in input order; the selector is saved with its fill values."""
    df = fit_rows(spark, root)
    table, medians = G.filled_contingency(df, NUM)
    kept = W.lineage_cut(G.top_k(G.scored_features(G.feature_gains(table, NUM), len(NUM)), "information_gain", TOP_K)
                         .select("feature", "position", "information_gain"))
    stats = SC.fit_numeric_stats(df, NUM)
    fills = ASM.FeatureEncoder(NUM, stats, ENC.Vocabulary([], {}), medians).fill_values()
    chosen = sorted((r["position"], r["feature"]) for r in kept.collect())
    selector = FeatureSelector(names=[name for _, name in chosen], positions=[p for p, _ in chosen],
                               fills=[float("nan") if fills[p - 1] is None else fills[p - 1] for p, _ in chosen])
    selector.write().overwrite().save(_selector_folder(spark, root))
    return kept


def apply_feature_selector(spark: SparkSession, root: str) -> DataFrame:
    """The selected features of each valid test connection, missing ones filled, by the selector as it was saved."""
    select_k_best(spark, root)
    selector = FeatureSelector.load(_selector_folder(spark, root))
    test = J.prepare_dataset(spark, root).where(F.col("split") == "test")
    return selector.transform(test).select("record_id", "family", "selected")


def feature_score_report(spark: SparkSession, root: str) -> DataFrame:
    """All four scores per scored feature ranked by combined score; full and two-column reports are written."""
    ranked = G.rank_by(feature_scores(spark, root), "combined_score").select(
        "feature", "information_gain", "dos_importance", "probe_importance", "combined_score", "rank")
    folder = W.workspace_for(spark, root) + "/reports"
    W.write_csv_report(ranked.orderBy("rank"), f"{folder}/feature_importance_with_dos_probe")
    W.write_csv_report(ranked.orderBy("rank").select("feature", "combined_score"), f"{folder}/feature_importance")
    return ranked


def _gain_sql(block: bool = False) -> str:
    """SQL for the per-feature scores of the 84 scored features."""
    n = len(NUM)
    names = ", ".join(f"({i + 1}, '{f}')" for i, f in enumerate(NUM))
    blk = ("floor((row_number() OVER (ORDER BY received_at, record_id) - 1) / " + str(BLOCK_SIZE) + ")"
           if block else "0")
    return f"""
WITH v AS ({Q.valid_rows('conn_train')}),
     vb AS (SELECT *, {blk} AS blk FROM v),
     l AS ({_long_cte('vb').replace('record_id FROM', 'record_id, blk FROM')}),
     md AS (SELECT position, median(x) AS med FROM l GROUP BY position),
     fl AS (SELECT l.position, coalesce(l.x, md.med) AS val, l.family, l.blk FROM l JOIN md USING (position)),
     g AS (SELECT position, val, blk, family, count(*) AS n FROM fl GROUP BY ALL),
     gv AS (SELECT position, val, blk, sum(n) AS nv, sum(n) FILTER (WHERE family = 'DoS') AS nd,
                   sum(n) FILTER (WHERE family = 'Probe') AS np FROM g GROUP BY ALL),
     tot AS (SELECT count(*) AS nn, count(*) FILTER (WHERE family = 'DoS') AS td,
                    count(*) FILTER (WHERE family = 'Probe') AS tp FROM v),
     fam AS (SELECT family, count(*) AS n FROM v GROUP BY family),
     h AS (SELECT -sum(n / (SELECT nn FROM tot) * log2(n / (SELECT nn FROM tot) + 1e-10)) AS hh FROM fam),
     hb AS (SELECT
              -(CASE WHEN td > 0 THEN td / nn * log2(td / nn + 1e-10) ELSE 0 END
                + CASE WHEN nn - td > 0 THEN (nn - td) / nn * log2((nn - td) / nn + 1e-10) ELSE 0 END) AS hd,
              -(CASE WHEN tp > 0 THEN tp / nn * log2(tp / nn + 1e-10) ELSE 0 END
                + CASE WHEN nn - tp > 0 THEN (nn - tp) / nn * log2((nn - tp) / nn + 1e-10) ELSE 0 END) AS hp
            FROM tot),
     ce AS (SELECT g.position, -sum(g.n * log2(g.n / gv.nv + 1e-10)) / (SELECT nn FROM tot) AS cond
            FROM g JOIN gv USING (position, val, blk) GROUP BY g.position),
     cb AS (SELECT position,
                   -sum(CASE WHEN coalesce(nd, 0) > 0 THEN nd * log2(nd / nv + 1e-10) ELSE 0 END
                        + CASE WHEN nv - coalesce(nd, 0) > 0 THEN (nv - coalesce(nd, 0)) * log2((nv - coalesce(nd, 0)) / nv + 1e-10) ELSE 0 END)
                     / (SELECT nn FROM tot) AS cd,
                   -sum(CASE WHEN coalesce(np, 0) > 0 THEN np * log2(np / nv + 1e-10) ELSE 0 END
                        + CASE WHEN nv - coalesce(np, 0) > 0 THEN (nv - coalesce(np, 0)) * log2((nv - coalesce(np, 0)) / nv + 1e-10) ELSE 0 END)
                     / (SELECT nn FROM tot) AS cp
            FROM gv GROUP BY position),
     nm AS (SELECT * FROM (VALUES {names}) t(position, src)),
     s AS (SELECT nm.src, ce.position, ce.cond, (SELECT hh FROM h) - ce.cond AS ig,
                  (SELECT hd FROM hb) - cb.cd AS dos, (SELECT hp FROM hb) - cb.cp AS probe
           FROM ce JOIN cb USING (position) JOIN nm USING (position)),
     scored AS (SELECT 'z_' || src AS feature, position::INTEGER AS position, cond, ig, dos, probe FROM s
                UNION ALL
                SELECT 'mm_' || src, (position + {n})::INTEGER, cond, ig, dos, probe FROM s),
     comb AS (SELECT *, sqrt(greatest(ig, 0) * (dos + 0.001) * (probe + 0.001)) AS combined FROM scored)
"""


CONDITIONAL_ENTROPY_SQL = _gain_sql() + "SELECT feature, position, cond AS conditional_entropy FROM comb"
INFORMATION_GAIN_SQL = _gain_sql() + "SELECT feature, position, ig AS information_gain FROM comb"
INFORMATION_GAIN_BLOCKED_SQL = _gain_sql(True) + "SELECT feature, position, ig AS information_gain_blocked FROM comb"
ONE_VS_REST_GAIN_SQL = _gain_sql() + "SELECT feature, position, dos AS dos_importance, probe AS probe_importance FROM comb"
COMBINED_FEATURE_SCORE_SQL = _gain_sql() + "SELECT feature, position, combined AS combined_score FROM comb"
TOP_K_FEATURES_SQL = _gain_sql() + f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY round(combined, 9) DESC, position DESC) AS INTEGER) AS rank,
                      feature, combined AS combined_score FROM comb) r WHERE rank <= {TOP_K}
"""
SELECT_K_BEST_SQL = _gain_sql() + f"""
SELECT feature, position, information_gain FROM (
  SELECT feature, position, ig AS information_gain,
         row_number() OVER (ORDER BY round(ig, 9) DESC, position DESC) AS r FROM comb) k WHERE r <= {TOP_K}
"""
FEATURE_SCORE_REPORT_SQL = _gain_sql() + """
SELECT feature, ig AS information_gain, dos AS dos_importance, probe AS probe_importance,
       combined AS combined_score,
       CAST(row_number() OVER (ORDER BY round(combined, 9) DESC, position DESC) AS INTEGER) AS rank
FROM comb
"""

