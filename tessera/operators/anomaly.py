"""Gaussian anomaly model: fit, density scores, threshold sweep and best threshold.

The model is one row of means and deviations, attached to scored rows with a
broadcast cross join of that single row. The threshold sweep is restated as a
histogram: each row is counted once at the first threshold that flags it, and
running sums over the 1,001 thresholds give exact confusion counts, so the data
is scanned a fixed number of times however many thresholds there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranks import exact_quantiles

FEATURES = ("amount", "distance")
SQRT_2PI = math.sqrt(2.0 * math.pi)
LOG_SQRT_2PI = math.log(SQRT_2PI)
SWEEP_STEPS = 1000


def fit_rows(obs: DataFrame, features=FEATURES) -> DataFrame:
    cond = F.col("sample_set") == "train"
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return obs.where(cond)


def tune_rows(obs: DataFrame, features=FEATURES) -> DataFrame:
    cond = (F.col("sample_set") == "test") & F.col("label").isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return obs.where(cond)


def gaussian_fit(rows: DataFrame, features=FEATURES) -> DataFrame:
    """One row: ``n`` and ``mean_<f>``, ``sd_<f>`` (sample deviation) per feature.

    A feature with zero (or undefined) deviation makes the query fail with a
    clear message when it runs, since no density can be formed from it.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_samp(f).alias(f"sd_{f}")]
    params = rows.agg(*aggs)
    for f in features:
        sd = F.col(f"sd_{f}")
        params = params.withColumn(
            f"sd_{f}",
            F.when(sd.isNull() | (sd == 0),
                   F.raise_error(F.lit(f"feature '{f}' has zero or undefined deviation")))
            .otherwise(sd))
    return params


def params_long(params: DataFrame, features=FEATURES) -> DataFrame:
    """``feature, n, mean, stddev``: one row per feature."""
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"),
                              F.col(f"sd_{f}").alias("stddev")) for f in features])
    return params.select("n", F.inline(rows)).select("feature", "n", "mean", "stddev")


def score(rows: DataFrame, params: DataFrame, features=FEATURES) -> DataFrame:
    """Adds ``density`` (product of per-feature normal densities) and ``log_density``."""
    scored = rows.crossJoin(F.broadcast(params))  # the model is a single row
    density = None
    log_density = None
    for f in features:
        z = (F.col(f) - F.col(f"mean_{f}")) / F.col(f"sd_{f}")
        pdf = F.exp(-(z * z) / 2.0) / (F.col(f"sd_{f}") * F.lit(SQRT_2PI))
        lpdf = -(z * z) / 2.0 - F.log(F.col(f"sd_{f}")) - F.lit(LOG_SQRT_2PI)
        density = pdf if density is None else density * pdf
        log_density = lpdf if log_density is None else log_density + lpdf
    drop = [c for c in params.columns]
    return scored.withColumn("density", density).withColumn("log_density", log_density).drop(*drop)


def score_range(scored: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """One row: ``min_density, max_density, step`` and the label totals ``p, n``."""
    return scored.agg(
        F.min("density").alias("min_density"), F.max("density").alias("max_density"),
        F.sum((F.col("label") == 1).cast("long")).alias("p"),
        F.sum((F.col("label") != 1).cast("long")).alias("n"),
    ).withColumn("step", (F.col("max_density") - F.col("min_density")) / F.lit(float(steps)))


def flag(scored: DataFrame, epsilon: float) -> DataFrame:
    """``flag`` = 1.0 when density is strictly below epsilon, else 0.0."""
    return scored.withColumn("flag", (F.col("density") < F.lit(epsilon)).cast("double"))


def _rates(tp, fp, fn):
    precision = tp / F.greatest(F.lit(1), tp + fp)
    recall = tp / F.greatest(F.lit(1), tp + fn)
    denom = 2 * tp + fp + fn
    f1 = F.when(denom > 0, (2 * tp) / denom).otherwise(F.lit(0.0))
    return precision.cast("double"), recall.cast("double"), f1.cast("double")


def confusion(scored: DataFrame, epsilon: float) -> DataFrame:
    """One row of confusion counts and rates at one threshold."""
    flagged = F.col("density") < F.lit(epsilon)
    pos = F.col("label") == 1
    counts = scored.agg(
        F.count(F.when(flagged & pos, 1)).alias("tp"),
        F.count(F.when(flagged & ~pos, 1)).alias("fp"),
        F.count(F.when(~flagged & pos, 1)).alias("fn"),
        F.count(F.when(~flagged & ~pos, 1)).alias("tn"),
    )
    precision, recall, f1 = _rates(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select(F.lit(float(epsilon)).alias("epsilon"), "tp", "fp", "fn", "tn",
                         precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def sweep(spark: SparkSession, scored: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Exact tp, fp, fn, precision, recall and F1 at each threshold ``lo + i * step``."""
    rng = score_range(scored, steps)
    lo, step = F.col("min_density"), F.col("step")

    def eps(i):
        return lo + i.cast("double") * step

    def flagged_at(i):
        return (i >= 0) & (i <= steps) & (F.col("density") < eps(i))

    never = F.lit(steps + 1)
    guess = F.when(step > 0, F.floor((F.col("density") - lo) / step).cast("int") + 1).otherwise(never)
    guess = F.least(F.greatest(guess, F.lit(0)), never)
    first = (F.when(flagged_at(guess - 1), guess - 1)
             .when(flagged_at(guess), guess)
             .when(flagged_at(guess + 1), guess + 1)
             .otherwise(never))
    # ``rng`` is a single row; the grid has 1,001 rows and meets only per-step counts.
    per_step = (scored.crossJoin(F.broadcast(rng.select("min_density", "step")))
                .withColumn("j", first)
                .groupBy("j").agg(F.sum((F.col("label") == 1).cast("long")).alias("pos_j"),
                                  F.sum((F.col("label") != 1).cast("long")).alias("neg_j")))
    grid = (spark.range(0, steps + 1).withColumnRenamed("id", "i")
            .crossJoin(F.broadcast(rng))
            .where((F.col("step") > 0) | (F.col("i") == 0)))
    upto = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = grid.join(F.broadcast(per_step), grid["i"] == per_step["j"], "left")
    tp = F.coalesce(F.sum(F.coalesce("pos_j", F.lit(0))).over(upto), F.lit(0))
    fp = F.coalesce(F.sum(F.coalesce("neg_j", F.lit(0))).over(upto), F.lit(0))
    counted = joined.select("i", eps(F.col("i")).alias("epsilon"), tp.alias("tp"), fp.alias("fp"),
                            (F.col("p") - tp).alias("fn"))
    precision, recall, f1 = _rates(F.col("tp"), F.col("fp"), F.col("fn"))
    return counted.select(F.col("i").cast("int").alias("step_idx"), "epsilon",
                          F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                          F.col("fn").cast("bigint").alias("fn"),
                          precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def best_threshold(sweep_df: DataFrame) -> DataFrame:
    """Highest F1, smallest step on ties; ``(null, 0, 0)`` when no F1 is positive."""
    best = sweep_df.agg(F.min_by(F.struct("step_idx", "epsilon", "f1"),
                                 F.struct(-F.col("f1"), F.col("step_idx"))).alias("b"))
    positive = F.col("b.f1") > 0
    return best.select(
        F.when(positive, F.col("b.step_idx")).cast("int").alias("best_step"),
        F.when(positive, F.col("b.epsilon")).otherwise(F.lit(0.0)).alias("epsilon"),
        F.when(positive, F.col("b.f1")).otherwise(F.lit(0.0)).alias("f1"),
    )


def without_features(obs: DataFrame, features=FEATURES) -> DataFrame:
    """Unlabelled rows that can't be scored, with the names of the features they lack in ``missing``."""
    names = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in features])
    return (obs.where(F.col("sample_set") == "train")
            .withColumn("missing", F.array_compact(names)).where(F.size("missing") > 0))


def below_threshold(scored: DataFrame, best: DataFrame) -> DataFrame:
    """The scored rows with a density strictly below the chosen threshold; none if none was found."""
    chosen = best.where(F.col("best_step").isNotNull()).select(F.col("epsilon").alias("_epsilon"))
    # ``chosen`` has one row at most.
    return scored.crossJoin(F.broadcast(chosen)).where(F.col("density") < F.col("_epsilon")).drop("_epsilon")


def summary_stats(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature: count, mean, sample deviation, min, exact quartiles, max."""
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ]))).where(F.col("value").isNotNull())
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["feature"])
    return moments.join(quart, "feature").select(
        "feature", "count", "mean", "stddev", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")
