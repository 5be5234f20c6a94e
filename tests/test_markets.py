"""Market comparisons against SQL, and quotes at the edges of their spans."""

import datetime as dt

import pytest

from tessera.operators import quotes
from tessera.plans import markets as q
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["trade_pair_correlation", "trade_venue_premium"])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same_rows(getattr(q, name)(spark, odd_dir), duck_odd, getattr(q, f"{name.upper()}_SQL"), digits=8)


def _trades(spark, rows):
    """Made-up trades of one pair at seconds of a day."""
    day = dt.datetime(2026, 3, 3)
    return spark.createDataFrame([("v", p, i, day.date(), day + dt.timedelta(seconds=s), float(price)) for i, (p, s, price) in enumerate(rows)],
                                 "venue string, pair string, tid bigint, date date, timestamp timestamp, price double")


def test_a_quote_is_the_latest_live_trade_of_the_last_hour(spark):
    live = _trades(spark, [("p", 3_500, 1), ("p", 3_500, 2), ("p", 7_300, 3), ("q", 7_300, 9)])
    asked = _trades(spark, [("p", s, 1) for s in (3_499, 3_500, 7_100, 7_101, 7_299, 7_300, 10_900, 10_901)])
    found = quotes.with_quotes(asked, live).orderBy("timestamp").collect()
    assert [r.quote for r in found] == [None, 2.0, 2.0, None, None, 3.0, 3.0, None]


def test_pairs_that_never_vary_or_never_meet_have_no_correlation(spark):
    hour = 3_600
    rows = [("a", 0, 1), ("a", hour, 2), ("a", 2 * hour, 1), ("a", 5 * hour, 4), ("b", 0, 5), ("c", 5 * hour, 1)]
    got = {(r.pair_a, r.pair_b): (r.hours, r.correlation) for r in quotes.pair_correlations(_trades(spark, rows)).collect()}
    assert got == {("a", "b"): (4, None), ("a", "c"): (0, None), ("b", "c"): (0, None)}
