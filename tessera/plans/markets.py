"""Queries that compare markets: pairs with each other, and venues with the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import quotes
from tessera.plans import fetch_trades, live_trades


def _priced_live_trades(spark: SparkSession, base: str) -> DataFrame:
    return live_trades.unique_live_trades(spark, base).where("price > 0")


def trade_pair_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of the hourly price changes of every two live pairs."""
    return quotes.pair_correlations(_priced_live_trades(spark, base))


def trade_venue_premium(spark: SparkSession, base: str) -> DataFrame:
    """Daily premium of each venue's stored trades over the live feed's price at the same moment."""
    stored = fetch_trades.trade_batch_ingest(spark, base).where("price IS NOT NULL")
    return quotes.venue_premiums(stored, _priced_live_trades(spark, base))


# The results stated in SQL (DuckDB dialect), for tests.
_LIVE = f"""
WITH live AS (
  SELECT * FROM (
    SELECT * FROM ({live_trades.TRADE_MESSAGE_NORMALIZE_SQL})
    QUALIFY row_number() OVER (PARTITION BY pair, tid ORDER BY msg_offset) = 1
  ) WHERE price > 0
)
"""

TRADE_PAIR_CORRELATION_SQL = _LIVE + """
, hourly AS (
  SELECT pair, epoch_us("timestamp") // 3600000000 AS hour, arg_max(price, ("timestamp", tid)) AS price FROM live GROUP BY ALL
), grid AS (
  SELECT pair, unnest(range(min(hour) + 1, (SELECT max(hour) FROM hourly) + 1)) AS hour FROM hourly GROUP BY pair
), priced AS (
  SELECT g.pair, g.hour, h.price FROM grid g ASOF JOIN hourly h ON g.pair = h.pair AND g.hour > h.hour
), changes AS (
  SELECT pair, hour, price / lag(price) OVER (PARTITION BY pair ORDER BY hour) - 1 AS change FROM priced
)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(x.hour) AS hours,
       CASE WHEN min(x.change) < max(x.change) AND min(y.change) < max(y.change) THEN corr(x.change, y.change) END AS correlation
FROM (SELECT DISTINCT pair FROM live) a JOIN (SELECT DISTINCT pair FROM live) b ON a.pair < b.pair
LEFT JOIN (changes x JOIN changes y ON x.hour = y.hour AND x.change IS NOT NULL AND y.change IS NOT NULL)
  ON x.pair = a.pair AND y.pair = b.pair
GROUP BY ALL
"""

TRADE_VENUE_PREMIUM_SQL = _LIVE + f"""
, stored AS (SELECT * FROM ({fetch_trades.TRADE_BATCH_INGEST_SQL}) WHERE price IS NOT NULL),
latest AS (
  SELECT pair, "timestamp", arg_max(price, tid) AS price FROM live GROUP BY ALL
), quoted AS (
  SELECT s.*, s.price / CASE WHEN s."timestamp" - l."timestamp" <= INTERVAL 1 HOUR THEN l.price END - 1 AS premium
  FROM stored s ASOF LEFT JOIN latest l ON s.pair = l.pair AND s."timestamp" >= l."timestamp"
)
SELECT venue, pair, "date", count(*) AS trades, count(premium) AS matched,
       avg(premium) AS mean_premium, min(premium) AS min_premium, max(premium) AS max_premium
FROM quoted GROUP BY ALL
"""
