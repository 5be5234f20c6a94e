"""Queries over the social feed (``feed_users``, ``feed_posts``): sets, predicates,
hashtags and the nested JSON export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import export, sets
from tessera.session import use_utc
from tessera.sources.tables import read_table

FIRST_YEAR, SECOND_YEAR = 2025, 2026
# A hashtag: '#' and then a maximal run of Unicode letters, decimal digits or '_'.
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"


def _posts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "feed_posts")


def _users(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "feed_users")


def authors_in_year(posts: DataFrame, year: int) -> DataFrame:
    """The set of authors (user ids) with a post created in the given UTC calendar year."""
    start, until = sets.year_bounds(year)
    return sets.keys_in_period(posts, "user_id", "created_at", start, until)


def poster_set_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Authors who posted in 2025, each once."""
    return authors_in_year(_posts(spark, base), FIRST_YEAR)


def poster_set_union(spark: SparkSession, base: str) -> DataFrame:
    """Authors who posted in 2025 or 2026."""
    posts = _posts(spark, base)
    return sets.set_union(authors_in_year(posts, FIRST_YEAR), authors_in_year(posts, SECOND_YEAR))


def poster_set_intersect(spark: SparkSession, base: str) -> DataFrame:
    """Authors who posted in both 2025 and 2026."""
    posts = _posts(spark, base)
    return sets.set_intersect(authors_in_year(posts, FIRST_YEAR), authors_in_year(posts, SECOND_YEAR))


def poster_set_except(spark: SparkSession, base: str) -> DataFrame:
    """Authors who posted in 2025 but not in 2026."""
    posts = _posts(spark, base)
    return sets.set_except(authors_in_year(posts, FIRST_YEAR), authors_in_year(posts, SECOND_YEAR))


def poster_set_membership(spark: SparkSession, base: str) -> DataFrame:
    """Registered users who are 2025 authors."""
    users = _users(spark, base).select("user_id", "name")
    return sets.members(users, authors_in_year(_posts(spark, base), FIRST_YEAR), ["user_id"])


def poster_set_complement(spark: SparkSession, base: str) -> DataFrame:
    """Registered users who are not 2025 authors."""
    users = _users(spark, base).select("user_id", "name")
    return sets.complement(users, authors_in_year(_posts(spark, base), FIRST_YEAR), ["user_id"])


def default_user_predicate() -> Column:
    """(age 18..30 or no email) and not (trimmed name starts with 'Ka')."""
    p1 = F.col("age").between(18, 30)
    p2 = F.col("email").isNull()
    p3 = F.regexp_replace("name", r"^\s+|\s+$", "").startswith("Ka")
    return sets.and_not(sets.any_of(p1, p2), p3)


def select_users(users: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Users satisfying ``predicate`` (the default composed predicate when omitted)."""
    return users.where(predicate if predicate is not None else default_user_predicate()).select(
        "user_id", "name", "age", "email")


def user_predicate_filter(spark: SparkSession, base: str) -> DataFrame:
    """Users selected by the default composed predicate."""
    return select_users(_users(spark, base))


def hashtags() -> Column:
    """Lower-cased hashtags of a post's content, in order and with repeats."""
    return F.transform(F.regexp_extract_all("content", F.lit(HASHTAG_PATTERN), 1), lambda t: F.lower(t))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts and authors per lower-cased hashtag.

    After the set-style flat map each (tag, post) appears once, and a post id
    identifies its author, so posts per tag is a plain count and only authors
    need a distinct count (one distinct aggregate, no row expansion).
    """
    pairs = sets.flat_map_distinct(posts.where(F.col("content").isNotNull()),
                                   ["post_id", "user_id"], hashtags(), "tag")
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"),
                                    F.countDistinct("user_id").alias("authors"))


def post_tag_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Distinct posts and authors per hashtag."""
    use_utc(spark)
    return hashtag_counts(read_table(spark, base, "feed_posts"))


def author_tag_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each author's hashtags as one sequence over all their posts in time order, repeats kept."""
    use_utc(spark)
    posts = (read_table(spark, base, "feed_posts").where(F.col("content").isNotNull())
             .select("post_id", "user_id", "content", "created_at").distinct())
    return sets.flat_map_sequence(posts, "user_id", F.to_date("created_at"), ["created_at", "post_id", "content"],
                                  hashtags(), "tag").select("user_id", "pos", "tag", "post_id")


def user_feed_json_export(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document per user with their posts in time order."""
    return export.user_feed_documents(_users(spark, base), _posts(spark, base))


def export_user_feeds(spark: SparkSession, base: str, output_path: str) -> DataFrame:
    """Write the user documents as JSON lines under ``output_path`` and return them."""
    docs = user_feed_json_export(spark, base)
    export.write_json_lines(docs, output_path)
    return docs


_YEARS = """
WITH a AS (
  SELECT DISTINCT user_id FROM feed_posts
  WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), b AS (
  SELECT DISTINCT user_id FROM feed_posts
  WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
)
"""
POSTER_SET_DISTINCT_SQL = _YEARS + "SELECT user_id FROM a"
POSTER_SET_UNION_SQL = _YEARS + "SELECT user_id FROM a UNION SELECT user_id FROM b"
POSTER_SET_INTERSECT_SQL = _YEARS + "SELECT user_id FROM a INTERSECT SELECT user_id FROM b"
POSTER_SET_EXCEPT_SQL = _YEARS + "SELECT user_id FROM a EXCEPT SELECT user_id FROM b"
POSTER_SET_MEMBERSHIP_SQL = _YEARS + """
SELECT user_id, name FROM feed_users WHERE user_id IN (SELECT user_id FROM a)
"""
POSTER_SET_COMPLEMENT_SQL = _YEARS + """
SELECT user_id, name FROM feed_users WHERE user_id NOT IN (SELECT user_id FROM a)
"""
USER_PREDICATE_FILTER_SQL = """
SELECT user_id, name, age, email FROM feed_users
WHERE (coalesce(age BETWEEN 18 AND 30, false) OR email IS NULL)
  AND NOT coalesce(starts_with(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), 'Ka'), false)
"""
POST_TAG_FLAT_MAP_SQL = """
WITH tags AS (
  SELECT DISTINCT post_id, user_id,
         lower(unnest(regexp_extract_all(content, '#([\\p{L}\\p{Nd}_]+)', 1))) AS tag
  FROM feed_posts WHERE content IS NOT NULL
)
SELECT tag, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors FROM tags GROUP BY tag
"""
AUTHOR_TAG_SEQUENCE_SQL = """
WITH p AS (
  SELECT DISTINCT post_id, user_id, content, created_at FROM feed_posts WHERE content IS NOT NULL
), tags AS (
  SELECT *, regexp_extract_all(content, '#([\\p{L}\\p{Nd}_]+)', 1) AS found FROM p
), t AS (
  SELECT *, lower(unnest(found)) AS tag, unnest(range(len(found))) AS i FROM tags
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, post_id NULLS FIRST, content, i) - 1
            AS INTEGER) AS pos, tag, post_id
FROM t
"""
USER_FEED_JSON_EXPORT_SQL = """
WITH p AS (
  SELECT DISTINCT post_id, user_id, content, created_at FROM feed_posts
), agg AS (
  SELECT user_id,
         list({'content': content, 'created': strftime(created_at, '%Y-%m-%dT%H:%M:%SZ')}
              ORDER BY created_at, post_id) AS posts
  FROM p GROUP BY user_id
)
SELECT u.user_id,
       CAST(to_json({'user': {'name': u.name, 'age': u.age, 'email': u.email},
                     'posts': coalesce(a.posts, [])}) AS VARCHAR) AS json
FROM feed_users u LEFT JOIN agg a USING (user_id)
"""
