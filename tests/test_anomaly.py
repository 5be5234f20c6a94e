import pytest

from tessera.operators import anomaly as an
from tessera.plans import anomaly as q
from tests.compare import assert_same_rows

CASES = [
    ("gaussian_fit_params", q.GAUSSIAN_FIT_PARAMS_SQL),
    ("gaussian_density_scores", q.GAUSSIAN_DENSITY_SCORES_SQL),
    ("density_score_range", q.DENSITY_SCORE_RANGE_SQL),
    ("anomaly_flags_at_epsilon", q.ANOMALY_FLAGS_AT_EPSILON_SQL),
    ("anomaly_confusion_at_epsilon", q.ANOMALY_CONFUSION_AT_EPSILON_SQL),
    ("anomaly_threshold_sweep", q.ANOMALY_THRESHOLD_SWEEP_SQL),
    ("anomaly_detector", q.ANOMALY_DETECTOR_SQL),
    ("feature_summary_stats", q.FEATURE_SUMMARY_STATS_SQL),
    ("card_fraud_alerts", q.CARD_FRAUD_ALERTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(q, name)(spark, odd_dir), duck_odd, sql, digits=9)


@pytest.mark.parametrize("name,sql", CASES[4:7], ids=[c[0] for c in CASES[4:7]])
def test_matches_sql_on_small_tables(spark, small_dir, duck_small, name, sql):
    assert_same_rows(getattr(q, name)(spark, small_dir), duck_small, sql, digits=9)


def test_zero_deviation_fails_clearly(spark):
    rows = spark.createDataFrame(
        [(1, "train", 5.0, 1.0, None), (2, "train", 5.0, 2.0, None), (3, "test", 5.0, 1.5, 1)],
        "obs_id bigint, sample_set string, amount double, distance double, label int")
    with pytest.raises(Exception, match="zero or undefined deviation"):
        an.gaussian_fit(an.fit_rows(rows)).collect()


def test_sweep_with_constant_density_has_one_threshold(spark):
    scored = spark.createDataFrame([(1, 0.5, 1), (2, 0.5, 0)], "obs_id bigint, density double, label int")
    rows = an.sweep(spark, scored).collect()
    assert [(r.step_idx, r.tp, r.fp, r.fn, r.f1) for r in rows] == [(0, 0, 0, 1, 0.0)]
    best = an.best_threshold(an.sweep(spark, scored)).collect()[0]
    assert (best.best_step, best.epsilon, best.f1) == (None, 0.0, 0.0)


def test_alerts_need_a_threshold_and_unscorable_rows_are_reported(spark, tmp_path):
    # Made-up transactions: no labelled one is a fraud, so no threshold has a positive F1.
    rows = [(1, "train", 5.0, 1.0, None), (2, "train", 6.0, 2.0, None), (3, "train", None, 2.0, None),
            (4, "train", None, None, None), (5, "test", 500.0, 1.5, 0), (6, "test", None, 1.5, 0), (7, "test", 5.0, 1.5, 0)]
    obs = spark.createDataFrame(rows, "obs_id bigint, sample_set string, amount double, distance double, label int") \
        .selectExpr("*", "TIMESTAMP '2026-01-01 00:00:00' AS observed_at")
    assert q.report_suspects(spark, obs, str(tmp_path / "none")).collect() == []
    unscored = spark.read.parquet(str(tmp_path / "none" / "unscored")).collect()
    assert {r.obs_id: r.missing for r in unscored} == {3: ["amount"], 4: ["amount", "distance"]}


def test_quantiles_follow_the_at_least_q_rule(spark):
    from tessera.operators.ranks import exact_quantiles
    values = [1.0, 1.0, 2.0, 3.0, 4.0, -1.0, 7.0, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).collect()[0]
    ordered = sorted(values)
    n = len(ordered)
    expect = [min(v for v in ordered if sum(x <= v for x in ordered) >= q * n) for q in (0.25, 0.5, 0.75)]
    assert [got.q0, got.q1, got.q2] == expect
