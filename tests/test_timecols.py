"""Integer time arithmetic against Python's own, including times before the epoch."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.timecols import floor_div, month_id_of, month_number, time_floor, whole_seconds_between

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40),
       st.sampled_from([60, 3600, 86400, 7]))
def test_floor_division_and_buckets(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r.q for r in df.select(floor_div(F.col("v"), n).alias("q")).collect()]
    assert got == [v // n for v in values]
    micros = [v % (10**15) - 5 * 10**14 for v in values]
    ts = spark.createDataFrame([(m,) for m in micros], "m bigint").select(F.timestamp_micros("m").alias("t"))
    buckets = [r.b for r in ts.select(time_floor(F.col("t"), n).alias("b")).collect()]
    want = [EPOCH + dt.timedelta(seconds=(m // 10**6) // n * n) for m in micros]
    assert [b.replace(tzinfo=dt.timezone.utc) if b.tzinfo is None else b for b in buckets] == want


def test_whole_seconds_round_down(spark):
    rows = [(0, 1_500_000), (2_000_000, 0), (0, -1), (-2_500_000, 0)]
    df = spark.createDataFrame(rows, "a bigint, b bigint").select(
        whole_seconds_between(F.timestamp_micros("b"), F.timestamp_micros("a")).alias("s"))
    assert [r.s for r in df.collect()] == [(b - a) // 10**6 for a, b in rows]


def test_month_ids_round_trip(spark):
    ids = ["1900.01", "1900.10", "1999.12", "2026.03", "bad", "2026.13"]
    df = spark.createDataFrame([(m,) for m in ids], "m string").select(
        "m", month_number(F.col("m")).alias("n"))
    rows = {r.m: r.n for r in df.collect()}
    assert rows["bad"] is None and rows["2026.13"] is None
    back = spark.createDataFrame([(n,) for m, n in rows.items() if n is not None], "n int") \
        .select(month_id_of(F.col("n")).alias("m")).collect()
    assert sorted(r.m for r in back) == sorted(m for m in ids if rows[m] is not None)
