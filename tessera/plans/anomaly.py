"""Queries of the card-transaction anomaly detector (``txn_observations``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import anomaly as an
from tessera.session import ensure_checkpoint_dir, fresh_location, use_utc
from tessera.sources.tables import read_table

EPSILON = 1e-5


@dataclass
class DetectorResult:
    """Fitted parameters (one row per feature) and the chosen threshold (one row)."""
    params: DataFrame
    best: DataFrame


def _obs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "txn_observations")


def _scored(spark: SparkSession, base: str) -> DataFrame:
    obs = _obs(spark, base)
    params = an.gaussian_fit(an.fit_rows(obs))
    return an.score(an.tune_rows(obs), params)


def detect(spark: SparkSession, obs: DataFrame, features=an.FEATURES) -> DetectorResult:
    """Fit on unlabelled rows, tune on labelled rows, return parameters and best threshold."""
    params = an.gaussian_fit(an.fit_rows(obs, features), features)
    scored = an.score(an.tune_rows(obs, features), params, features)
    return DetectorResult(an.params_long(params, features),
                          an.best_threshold(an.sweep(spark, scored)))


def report_suspects(spark: SparkSession, obs: DataFrame, output: str, features=an.FEATURES) -> DataFrame:
    """Write the suspicious unlabelled transactions to ``output/alerts`` and those that lack a feature,
    and so can't be scored, to ``output/unscored``; return the alerts."""
    ensure_checkpoint_dir(spark)
    unlabelled = an.fit_rows(obs, features)
    # One row, used by the tuning and by the scoring: both must see the same model to the last bit.
    params = an.gaussian_fit(unlabelled, features).checkpoint(eager=True)
    best = an.best_threshold(an.sweep(spark, an.score(an.tune_rows(obs, features), params, features)))
    alerts = an.below_threshold(an.score(unlabelled, params, features), best) \
        .select("obs_id", "observed_at", *features, "log_density")
    alerts.write.parquet(f"{output}/alerts")
    an.without_features(obs, features).select("obs_id", "observed_at", *features, "missing") \
        .write.parquet(f"{output}/unscored")
    return spark.read.schema(alerts.schema).parquet(f"{output}/alerts")


def feature_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each feature of the unlabelled rows."""
    obs = _obs(spark, base)
    return an.summary_stats(obs.where("sample_set = 'train'"))


def gaussian_fit_params(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature mean and sample deviation of the anomaly model."""
    obs = _obs(spark, base)
    return an.params_long(an.gaussian_fit(an.fit_rows(obs)))


def gaussian_density_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled row's Gaussian density under the model, and its logarithm."""
    return _scored(spark, base).select("obs_id", "label", "density", "log_density")


def density_score_range(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest labelled density and the threshold step between them."""
    return an.score_range(_scored(spark, base)).select("min_density", "max_density", "step")


def anomaly_flags_at_epsilon(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled row flagged when its density is strictly below 1e-5."""
    return an.flag(_scored(spark, base), EPSILON).select("obs_id", "density", "flag")


def anomaly_confusion_at_epsilon(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 at the 1e-5 threshold."""
    return an.confusion(_scored(spark, base), EPSILON)


def anomaly_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Exact confusion counts and rates at each of the 1,001 evenly spaced thresholds."""
    return an.sweep(spark, _scored(spark, base))


def anomaly_detector(spark: SparkSession, base: str) -> DataFrame:
    """The threshold step with the best F1 (smallest step on ties), or none when no F1 is positive."""
    return detect(spark, _obs(spark, base)).best


def card_fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Unlabelled transactions whose density lies below the tuned threshold; those without a feature are reported apart."""
    return report_suspects(spark, _obs(spark, base), fresh_location(spark, "fraud-alerts"))


# The results stated in SQL (DuckDB dialect), for tests: the model, the densities and a brute-force
# sweep that tests every threshold against every row.
_SCORED = f"""
WITH fit AS (
  SELECT * FROM txn_observations
  WHERE sample_set = 'train' AND amount IS NOT NULL AND distance IS NOT NULL
), params AS (
  SELECT count(*) AS n, avg(amount) AS mean_amount, stddev_samp(amount) AS sd_amount,
         avg(distance) AS mean_distance, stddev_samp(distance) AS sd_distance
  FROM fit
), tune AS (
  SELECT * FROM txn_observations
  WHERE sample_set = 'test' AND amount IS NOT NULL AND distance IS NOT NULL AND label IS NOT NULL
), z AS (
  SELECT t.obs_id, t.label, p.sd_amount, p.sd_distance,
         (t.amount - p.mean_amount) / p.sd_amount AS za,
         (t.distance - p.mean_distance) / p.sd_distance AS zd
  FROM tune t CROSS JOIN params p
), scored AS (
  SELECT obs_id, label,
         (exp(-(za * za) / 2.0) / (sd_amount * {an.SQRT_2PI!r}))
           * (exp(-(zd * zd) / 2.0) / (sd_distance * {an.SQRT_2PI!r})) AS density,
         (-(za * za) / 2.0 - ln(sd_amount) - {an.LOG_SQRT_2PI!r})
           + (-(zd * zd) / 2.0 - ln(sd_distance) - {an.LOG_SQRT_2PI!r}) AS log_density
  FROM z
), rng AS (
  SELECT min(density) AS lo, max(density) AS hi, (max(density) - min(density)) / 1000.0 AS step FROM scored
), grid AS (
  SELECT CAST(i AS INTEGER) AS step_idx, lo + CAST(i AS DOUBLE) * step AS epsilon
  FROM rng, range(0, 1001) r(i) WHERE step > 0 OR i = 0
), sweep AS (
  SELECT g.step_idx, g.epsilon,
         count(*) FILTER (WHERE s.density < g.epsilon AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.density < g.epsilon AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE NOT (s.density < g.epsilon) AND s.label = 1) AS fn
  FROM grid g CROSS JOIN scored s GROUP BY g.step_idx, g.epsilon
), rated AS (
  SELECT step_idx, epsilon, tp, fp, fn,
         tp / greatest(1, tp + fp) AS precision, tp / greatest(1, tp + fn) AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM sweep
)
"""

GAUSSIAN_FIT_PARAMS_SQL = _SCORED + """
SELECT 'amount' AS feature, n, mean_amount AS mean, sd_amount AS stddev FROM params
UNION ALL
SELECT 'distance', n, mean_distance, sd_distance FROM params
"""

GAUSSIAN_DENSITY_SCORES_SQL = _SCORED + "SELECT obs_id, label, density, log_density FROM scored"

DENSITY_SCORE_RANGE_SQL = _SCORED + """
SELECT lo AS min_density, hi AS max_density, step FROM rng
"""

ANOMALY_FLAGS_AT_EPSILON_SQL = _SCORED + """
SELECT obs_id, density, CASE WHEN density < 1e-5 THEN 1.0 ELSE 0.0 END AS flag FROM scored
"""

ANOMALY_CONFUSION_AT_EPSILON_SQL = _SCORED + """
SELECT 1e-5 AS epsilon, tp, fp, fn, tn,
       tp / greatest(1, tp + fp) AS precision, tp / greatest(1, tp + fn) AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (
  SELECT count(*) FILTER (WHERE density < 1e-5 AND label = 1) AS tp,
         count(*) FILTER (WHERE density < 1e-5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE NOT density < 1e-5 AND label = 1) AS fn,
         count(*) FILTER (WHERE NOT density < 1e-5 AND label <> 1) AS tn
  FROM scored
)
"""

ANOMALY_THRESHOLD_SWEEP_SQL = _SCORED + "SELECT * FROM rated"

ANOMALY_DETECTOR_SQL = _SCORED + """
SELECT CASE WHEN f1 > 0 THEN step_idx END AS best_step,
       CASE WHEN f1 > 0 THEN epsilon ELSE 0.0 END AS epsilon,
       CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM (SELECT * FROM rated ORDER BY f1 DESC, step_idx LIMIT 1)
"""

CARD_FRAUD_ALERTS_SQL = _SCORED + f"""
, best AS (SELECT epsilon FROM rated WHERE f1 > 0 ORDER BY f1 DESC, step_idx LIMIT 1
), unlabelled AS (
  SELECT f.*, (amount - mean_amount) / sd_amount AS za, (distance - mean_distance) / sd_distance AS zd,
         sd_amount, sd_distance
  FROM fit f CROSS JOIN params
)
SELECT obs_id, CAST(observed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS observed_at, amount, distance,
       (-(za * za) / 2.0 - ln(sd_amount) - {an.LOG_SQRT_2PI!r})
         + (-(zd * zd) / 2.0 - ln(sd_distance) - {an.LOG_SQRT_2PI!r}) AS log_density
FROM unlabelled CROSS JOIN best
WHERE (exp(-(za * za) / 2.0) / (sd_amount * {an.SQRT_2PI!r}))
        * (exp(-(zd * zd) / 2.0) / (sd_distance * {an.SQRT_2PI!r})) < epsilon
"""

FEATURE_SUMMARY_STATS_SQL = """
WITH long AS (
  SELECT 'amount' AS feature, amount AS value FROM txn_observations WHERE sample_set = 'train' AND amount IS NOT NULL
  UNION ALL
  SELECT 'distance', distance FROM txn_observations WHERE sample_set = 'train' AND distance IS NOT NULL
), ranked AS (
  SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long
)
SELECT feature, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       min(value) FILTER (WHERE cum >= n * 0.25) AS q25,
       min(value) FILTER (WHERE cum >= n * 0.5) AS q50,
       min(value) FILTER (WHERE cum >= n * 0.75) AS q75,
       max(value) AS max
FROM ranked GROUP BY feature
"""
