"""Declared schemas of the input tables and one reader for all of them.

Every table is one Parquet dataset named ``<base>/<name>.parquet``. Reading with
a declared schema keeps month ids as strings and fails loudly on a changed
layout instead of silently inferring new types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "trade_fetches": (
        "fetch_id bigint, venue string, pair string, source_url string, span string, "
        "fetched_at timestamp, http_status int, payload string"
    ),
    "trade_messages": (
        "msg_offset bigint, channel string, event string, received_at timestamp, body string"
    ),
    "txn_observations": (
        "obs_id bigint, observed_at timestamp, sample_set string, amount double, "
        "distance double, label int"
    ),
    "mail_lines": (
        "line_id bigint, mailbox string, message_id bigint, line_no int, text string"
    ),
    "tumor_samples": (
        "sample_id bigint, clump_thickness int, cell_size_uniformity int, "
        "cell_shape_uniformity int, marginal_adhesion int, epithelial_cell_size int, "
        "bare_nuclei string, bland_chromatin int, normal_nucleoli int, mitoses int, "
        "class_code int"
    ),
    "flower_samples": (
        "specimen_id bigint, sepal_length_cm double, sepal_width_cm double, "
        "petal_length_cm double, petal_width_cm double, species string"
    ),
    "equity_monthly": (
        "index_code string, region_code string, month_id string, level double, "
        "annual_dividend double"
    ),
    "cpi_monthly": "region_code string, month_id string, cpi double",
    "retirement_plans": (
        "plan_id bigint, index_code string, annual_rate double, from_month string, "
        "until_month string, years_saving int, years_retired int, net_income int, "
        "expenses int, initial_capital double, month_offset int"
    ),
    "feed_users": "user_id bigint, name string, age int, email string, signup_at timestamp",
    "feed_posts": "post_id bigint, user_id bigint, content string, created_at timestamp",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
