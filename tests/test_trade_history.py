import datetime as dt

from tessera.plans import trade_history as q
from tests.compare import assert_same_rows


def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert assert_same_rows(q.trade_current_history(spark, odd_dir), duck_odd, q.TRADE_CURRENT_HISTORY_SQL) > 0


def test_live_trades_count_from_the_cut_on(spark):
    at = lambda second: dt.datetime(2026, 3, 2, 12, 0, second)
    trade = "pair string, tid long, timestamp timestamp, date date, price double, sell boolean, amount double"
    rest = (dt.date(2026, 3, 2), 1.0, False, 1.0)
    stored = spark.createDataFrame([("v", "a", 1, at(5), *rest)], "venue string, " + trade)
    live = spark.createDataFrame([(p, tid, at(s), *rest) for p, tid, s in
                                  [("a", 1, 9), ("a", 2, 10), ("b", 3, 1), ("A", 4, 1), ("c", 5, 1)]], trade)
    reach = spark.createDataFrame([("a", at(10)), ("b", None)], "pair string, cut timestamp")
    got = {(r.feed, r.pair, r.tid) for r in q.continued(stored, reach, live).collect()}
    assert got == {("v", "a", 1), ("live", "a", 2), ("live", "b", 3), ("live", "A", 4), ("live", "c", 5)}
