"""Streams run to completion equal the batch result, and a restart adds nothing."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tessera.operators import messages
from tessera.plans import mail
from tessera.sources.streams import stream_table
from tessera.streaming import bars, ingest, relay, spam_filter


def _land_in_two_parts(spark, table_path, order_col, folder):
    """Write a table as ordered files: the first half now, the second half later."""
    df = spark.read.parquet(table_path)
    key = F.col(order_col).cast("long") if order_col == "msg_offset" else F.unix_micros(order_col)
    cut = df.select(F.percentile_approx(key, 0.5).alias("c")).collect()[0].c
    first, second = os.path.join(folder, "first"), os.path.join(folder, "second")
    df.where(key <= cut).coalesce(1).write.parquet(first)
    df.where(key > cut).coalesce(1).write.parquet(second)
    return first, second, df


def _move_parquet(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, name), os.path.join(dst, os.path.basename(src) + "-" + name))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_relay_equals_batch_and_restart_adds_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="relay-")
    first, second, table = _land_in_two_parts(spark, f"{odd_dir}/trade_messages.parquet",
                                              "msg_offset", os.path.join(root, "staging"))
    landing = os.path.join(root, "landing")
    _move_parquet(first, f"{landing}/trade_messages.parquet")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    relay.run_relay(spark, landing, out, ck)
    _move_parquet(second, f"{landing}/trade_messages.parquet")
    relay.run_relay(spark, landing, out, ck)
    got = relay.relayed_records(spark, out)
    want = messages.keyed_records(messages.normalize_messages(table))
    assert got.count() == want.count()
    assert _same(got, want)
    assert relay.quarantined(spark, out).count() == messages.reject_messages(table).count() + \
        messages.normalize_messages(table).where("tid > 2147483647 OR tid < -2147483648").count()


def test_records_and_quarantine_go_to_two_sinks(spark, odd_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="sinks-")
    table = spark.read.parquet(f"{odd_dir}/trade_messages.parquet")
    go = lambda: relay.start_relay(spark, stream_table(spark, odd_dir, "trade_messages"), f"{root}/out", f"{root}/ck", "json",
                                   quarantine=f"{root}/aside", available_now=True).awaitTermination()
    with monkeypatch.context() as patch:  # the first attempt fails between the sinks
        patch.setattr(relay, "append_new_keys", lambda *args: 1 / 0)
        with pytest.raises(StreamingQueryException):
            go()
    go()
    want = messages.keyed_records(messages.normalize_messages(table)).select("value")
    assert _same(spark.read.schema("value string").json(f"{root}/out").distinct(), want.distinct())
    assert spark.read.parquet(f"{root}/aside").count() == messages.reject_messages(table).count() + \
        messages.normalize_messages(table).where("tid > 2147483647 OR tid < -2147483648").count()


def test_minute_bars_equal_batch_bars(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="bars-")
    first, second, table = _land_in_two_parts(spark, f"{odd_dir}/trade_messages.parquet",
                                              "msg_offset", os.path.join(root, "staging"))
    landing = os.path.join(root, "landing")
    _move_parquet(first, f"{landing}/trade_messages.parquet")
    out, ck = os.path.join(root, "bars"), os.path.join(root, "ck")
    bars.run_bars(spark, landing, out, ck)
    _move_parquet(second, f"{landing}/trade_messages.parquet")
    got = bars.run_bars(spark, landing, out, ck)
    unique = messages.first_copy_per_trade(messages.normalize_messages(table))
    want = bars.minute_bars(unique)
    g = {(r.pair, r.minute_start): r for r in got.collect()}
    w = {(r.pair, r.minute_start): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k, row in w.items():
        other = g[k]
        assert (other.open, other.high, other.low, other.close, other.trades, other.sells) == \
            (row.open, row.high, row.low, row.close, row.trades, row.sells)
        assert abs(other.volume - row.volume) <= 1e-9 * max(1.0, abs(row.volume))


def test_single_file_and_folder_tables_stream_alike(spark, odd_dir):
    for run in (lambda base, p: relay.run_relay(spark, base, f"{p}/out", f"{p}/ck"),
                lambda base, p: ingest.run_ingest(spark, base, f"{p}/out", f"{p}/quarantine", f"{p}/ck"),
                lambda base, p: bars.run_bars(spark, base, f"{p}/out", f"{p}/ck").drop("volume")):
        root = tempfile.mkdtemp(prefix="folder-")
        for name in ("trade_messages", "trade_fetches"):
            spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/in/{name}.parquet")
        one, many = run(odd_dir, f"{root}/one"), run(f"{root}/in", f"{root}/many")
        assert one.count() > 0 and _same(one, many)


def test_earliest_fetch_wins_in_any_row_order(spark):
    # Made-up fetches: the later one, with another price, comes first.
    say = lambda price: '[{"date":"1772500000","tid":"1","price":"%s","type":"0","amount":"1"}]' % price
    rows = [(2, "v", "p", "u", "hour", "2026-03-03 02:00:00", 200, say(2)), (1, "v", "p", "u", "hour", "2026-03-03 01:00:00", 200, say(1))]
    names = "fetch_id long, venue string, pair string, source_url string, span string, at string, http_status int, payload string"
    root = tempfile.mkdtemp(prefix="order-")
    spark.createDataFrame(rows, names).coalesce(1).withColumn("fetched_at", F.to_timestamp("at")).drop("at") \
        .write.parquet(f"{root}/in/trade_fetches.parquet")
    got = ingest.run_ingest(spark, f"{root}/in", f"{root}/store", f"{root}/quarantine", f"{root}/ck")
    assert [r.price for r in got.collect()] == [1.0]


def test_a_trade_dated_ahead_makes_no_other_late(spark):
    # Made-up messages in two files; the first holds a trade dated a year ahead.
    root = tempfile.mkdtemp(prefix="ahead-")
    body = '{"id":%d,"timestamp":"%d","price":1.0,"amount":1.0,"type":0}'
    for n, (tid, seconds) in enumerate([(1, 1804000000), (2, 1772500000), (3, 1772500001)]):
        spark.createDataFrame([(n, "live_trades_p", "trade", 1772500002 + n, body % (tid, seconds))],
                              "msg_offset long, channel string, event string, at long, body string") \
            .withColumn("received_at", F.timestamp_seconds("at")).drop("at") \
            .write.mode("append").parquet(f"{root}/in/trade_messages.parquet")
        got = bars.run_bars(spark, f"{root}/in", f"{root}/out", f"{root}/ck")
    assert sorted(r.trades for r in got.collect()) == [1, 2]


def test_spam_filter_predicts_like_the_classifier_and_restart_adds_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="spam-")
    lines = spark.read.parquet(f"{odd_dir}/mail_lines.parquet")
    run = mail.train_spam_classifier(lines, f"{root}/model")
    lines.where("line_id % 2 = 0").write.parquet(f"{root}/in/mail_lines.parquet")
    go = lambda: spam_filter.run_filter(spark, f"{root}/in", f"{root}/model", f"{root}/out", f"{root}/ck")
    go()
    lines.where("line_id % 2 = 1 OR line_id IS NULL").write.mode("append").parquet(f"{root}/in/mail_lines.parquet")
    go()
    got = go()
    assert _same(got.select("line_id"), lines.where("text IS NOT NULL").select("line_id"))
    assert _same(spam_filter.quarantined(spark, f"{root}/out"), lines.where("text IS NULL").select("line_id"))
    assert run.predictions.select("line_id", "prediction").distinct().exceptAll(got.distinct()).count() == 0
