"""Physical plan properties the jobs rely on at scale."""

import datetime as dt
import os
import tempfile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_pair_limits_before_the_shuffle(spark, small_dir):
    from tessera.plans import live_trades
    plan = _plan(live_trades.trade_preview_first_n(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_message_bodies_are_parsed_once(spark, small_dir):
    from tessera.plans import live_trades
    plan = _plan(live_trades.trade_message_normalize(spark, small_dir))
    assert plan.count("from_json(") == 1


def test_year_filters_reach_the_scan(spark, small_dir):
    from tessera.plans import feeds
    plan = _plan(feeds.poster_set_except(spark, small_dir))
    assert plan.count("PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at") == 2


def test_trade_dedup_combines_map_side(spark, small_dir):
    from tessera.plans import live_trades
    plan = _plan(live_trades.trade_daily_volume(spark, small_dir))
    assert "partial_min(" in plan


def test_order_sketches_are_kept_per_pair_not_per_trade(spark):
    from tessera.operators import market
    trades = spark.createDataFrame(
        [("p", 1, 10, 20), ("p", 1, 10, 20), ("p", 1, 11, None), ("p", 2, 10, 21), ("q", 1, None, None)],
        "pair string, tid bigint, buy_order_id bigint, sell_order_id bigint")
    counted = market.distinct_orders(trades)
    steps = [line for line in _plan(counted).splitlines() if "approx_count_distinct(" in line]
    assert steps and not any("tid#" in line.split("functions=")[0] for line in steps)
    assert sorted(map(tuple, counted.collect())) == [("p", 2, 2, 2), ("q", 1, 0, 0)]


def test_plan_arrays_are_broadcast_not_shuffled_with_plans(spark, small_dir):
    from tessera.plans import retirement
    plan = _plan(retirement.plan_projection_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_threshold_sweep_never_pairs_rows_with_thresholds(spark, small_dir):
    from tessera.plans import anomaly
    plan = _plan(anomaly.anomaly_threshold_sweep(spark, small_dir))
    assert "CartesianProduct" not in plan


def test_size_check_counts_texts_and_arrays(spark):
    from tessera.operators.joins import side_bytes
    df = spark.createDataFrame([(1, list(range(10)), "a" * 100), (2, None, None)], "k int, a array<int>, t string")
    assert 180 <= side_bytes(df) <= 300
    assert side_bytes(df.limit(0)) == 0


def test_relay_parses_each_message_once(spark, small_dir):
    from tessera.streaming import relay
    raw = spark.read.parquet(f"{small_dir}/trade_messages.parquet")
    assert _plan(relay.relay_rows(raw)).count("from_json(") == 1


def test_term_statistics_read_the_lines_once(spark, small_dir):
    from tessera.plans import mail
    assert "mail_lines" not in _plan(mail.naive_bayes_term_model(spark, small_dir))
