"""Nested JSON export: one document per parent with its children in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREATED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def nest_children(children: DataFrame, parent_key: str, order_cols: list[str],
                  child: Column, name: str) -> DataFrame:
    """``parent_key, <name>``: each parent's children as an array, ordered by ``order_cols``.

    Children are grouped before the parent join, so the join is one-to-one and
    the array is built with partial aggregation on the child side.
    """
    packed = F.struct(*[F.col(c) for c in order_cols], child.alias("_child"))
    return (children.groupBy(parent_key)
            .agg(F.sort_array(F.collect_list(packed)).alias("_items"))
            .select(parent_key, F.transform("_items", lambda x: x["_child"]).alias(name)))


def user_feed_documents(users: DataFrame, posts: DataFrame) -> DataFrame:
    """``user_id, json``: {"user": {name, age, email}, "posts": [{content, created}, ...]}."""
    unique_posts = posts.select("post_id", "user_id", "content", "created_at").distinct()
    child = F.struct(F.col("content"),
                     F.date_format("created_at", CREATED_FORMAT).alias("created"))
    nested = nest_children(unique_posts, "user_id", ["created_at", "post_id"], child, "posts")
    empty = F.array().cast("array<struct<content:string,created:string>>")
    doc = F.struct(F.struct("name", "age", "email").alias("user"),
                   F.coalesce(F.col("posts"), empty).alias("posts"))
    return (users.join(nested, "user_id", "left")
            .select("user_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json")))


def write_json_lines(docs: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON document per line (line breaks inside text are escaped)."""
    docs.select(column).write.mode("errorifexists").text(path)
