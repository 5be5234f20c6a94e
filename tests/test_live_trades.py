import pytest

from tessera.plans import live_trades as q
from tests.compare import assert_same_rows

CASES = [
    ("trade_message_parse", q.TRADE_MESSAGE_PARSE_SQL),
    ("trade_message_rejects", q.TRADE_MESSAGE_REJECTS_SQL),
    ("trade_message_normalize", q.TRADE_MESSAGE_NORMALIZE_SQL),
    ("trade_late_arrivals", q.TRADE_LATE_ARRIVALS_SQL),
    ("trade_message_redeliveries", q.TRADE_MESSAGE_REDELIVERIES_SQL),
    ("trades_in_window", q.TRADES_IN_WINDOW_SQL),
    ("trade_hourly_counts", q.TRADE_HOURLY_COUNTS_SQL),
    ("trade_preview_first_n", q.TRADE_PREVIEW_FIRST_N_SQL),
    ("trade_daily_volume", q.TRADE_DAILY_VOLUME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    df = getattr(q, name)(spark, odd_dir)
    assert assert_same_rows(df, duck_odd, sql) > 0


def test_golden_live_trade_json_and_key(spark):
    import json

    from tessera.operators import messages
    body = ('{"amount": 0.045318270000000001, "buy_order_id": 1969499130, "sell_order_id": 1969495276, '
            '"amount_str": "0.04531827", "price_str": "6339.73", "timestamp": "1533797395", '
            '"price": 6339.7299999999996, "type": 0, "id": 71826763}')
    df = spark.createDataFrame([(1, "live_trades_btcusd", "trade", body)],
                               "msg_offset bigint, channel string, event string, body string")
    trades = messages.normalize_messages(df)
    text = messages.serialize_trades(trades).collect()[0].json
    assert text == ('{"timestamp":"2018-08-09 06:49:55","date":"2018-08-09","tid":71826763,'
                    '"price":6339.73,"sell":false,"amount":0.04531827}')
    assert list(json.loads(text)) == ["timestamp", "date", "tid", "price", "sell", "amount"]
    record = messages.keyed_records(trades).collect()[0]
    assert record.topic == "transactions"
    assert bytes(record.key) == (71826763).to_bytes(4, "big", signed=True)


def test_quantiles_within_stated_rank_error(spark, odd_dir):
    import math
    quant = {(r.pair, r.date): r for r in q.trade_price_quantiles_approx(spark, odd_dir).collect()}
    prices = {}
    for r in q.unique_live_trades(spark, odd_dir).select("pair", "date", "price").collect():
        prices.setdefault((r.pair, r.date), []).append(r.price)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        row = quant[key]
        assert row.trades == n
        for qq, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_distinct_order_estimates_within_five_percent(spark, small_dir):
    from pyspark.sql import functions as F

    from tessera.operators import messages
    raw = spark.read.parquet(f"{small_dir}/trade_messages.parquet")
    trades = messages.normalize_messages(raw, keep=("buy_order_id", "sell_order_id"))
    exact = {r.pair: r for r in trades.groupBy("pair").agg(
        F.countDistinct("tid").alias("t"), F.countDistinct("buy_order_id").alias("b"),
        F.countDistinct("sell_order_id").alias("s")).collect()}
    for r in q.trade_order_ids_distinct_approx(spark, small_dir).collect():
        e = exact[r.pair]
        assert r.trades == e.t
        assert abs(r.buy_orders - e.b) <= 0.05 * e.b and abs(r.sell_orders - e.s) <= 0.05 * e.s


def test_reject_reasons_on_made_up_messages(spark):
    from tessera.operators import messages
    # Made-up message bodies for the test.
    rows = [
        (1, "trade", None),
        (2, "trade", '{"id": 5, "timestamp": "17'),
        (3, "trade", '[1, 2]'),
        (4, "trade", '{"id": 5, "timestamp": 1700000000, "price": 1.0, "amount": 1.0, "type": 0}'),
        (5, "trade", '{"id": 5, "timestamp": "1700000000", "price": "n/a", "amount": 1.0, "type": 0}'),
        (6, "trade", '{"id": 5, "timestamp": "1700000000", "price": 1, "amount": 1.0, "type": 2}'),
        (7, "trade", '{"id": 5, "timestamp": "1700000000", "price": 1, "amount": 1.0, "type": 1, "x": 9}'),
        (8, "heartbeat", "{}"),
    ]
    df = spark.createDataFrame([(o, "live_trades_ethusd", e, b) for o, e, b in rows],
                               "msg_offset bigint, channel string, event string, body string")
    got = {r.msg_offset: r.reason for r in messages.reject_messages(df).collect()}
    assert got == {1: "missing", 2: "malformed", 3: "malformed", 4: "bad_field", 5: "bad_field",
                   6: "bad_field"}
    ok = messages.normalize_messages(df).collect()
    assert [(r.msg_offset, r.pair, r.price, r.sell) for r in ok] == [(7, "ethusd", 1.0, True)]


def test_first_n_with_no_rows_requested(spark, small_dir):
    from tessera.operators import market
    trades = q.unique_live_trades(spark, small_dir)
    for n in (0, -3):
        out = market.first_n_per_pair(trades, n)
        assert out.count() == 0
        assert out.columns == ["pair", "rank", "tid", "timestamp", "price", "amount"]
    three = market.first_n_per_pair(trades, 3).groupBy("pair").count().collect()
    assert three and all(r["count"] <= 3 for r in three)


def test_bodies_must_be_strict_json_of_the_declared_types(spark):
    from tessera.operators import messages
    # Made-up message bodies for the test.
    good = '{"id": 5, "timestamp": "1700000000", "price": 1, "amount": 1.0, "type": 0, "amount_str": 7}'
    rows = [(1, good), (2, good + " more"), (3, good.replace('"', "'")), (4, good.replace('"price": 1,', '"price": "NaN",')),
            (5, good.replace('"1700000000"', '1700000000, "x": {"timestamp": "1"}')), (6, good.replace("5", '"5"'))]
    df = spark.createDataFrame([(o, "live_trades_p", "trade", b) for o, b in rows],
                               "msg_offset bigint, channel string, event string, body string")
    assert {r.msg_offset: r.reason for r in messages.reject_messages(df).collect()} == {
        2: "malformed", 3: "malformed", 4: "bad_field", 5: "bad_field", 6: "bad_field"}
    parsed = {r.msg_offset: r for r in messages.parse_messages(df).collect()}
    assert set(parsed) == {1, 4, 5, 6}
    assert (parsed[1].timestamp, parsed[1].amount_str, parsed[5].timestamp, parsed[4].price) == ("1700000000", None, None, None)


def test_repeated_field_names_reject_no_message(spark):
    from tessera.operators import messages
    # Made-up message body: the last value of a repeated name counts.
    body = '{"id": 5, "x": 1, "x": 2, "timestamp": "1", "timestamp": "1700000000", "price": 7, "price": 8, "amount": 1.0, "type": 0}'
    df = spark.createDataFrame([(1, "live_trades_p", "trade", body)], "msg_offset bigint, channel string, event string, body string")
    assert messages.reject_messages(df).count() == 0
    assert [(r.price, r.timestamp.timestamp()) for r in messages.normalize_messages(df).collect()] == [(8.0, 1700000000)]
