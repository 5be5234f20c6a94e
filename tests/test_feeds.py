import json

import pytest

from tessera.plans import feeds as q
from tests.compare import assert_same_rows

CASES = [
    ("poster_set_distinct", q.POSTER_SET_DISTINCT_SQL),
    ("poster_set_union", q.POSTER_SET_UNION_SQL),
    ("poster_set_intersect", q.POSTER_SET_INTERSECT_SQL),
    ("poster_set_except", q.POSTER_SET_EXCEPT_SQL),
    ("poster_set_membership", q.POSTER_SET_MEMBERSHIP_SQL),
    ("poster_set_complement", q.POSTER_SET_COMPLEMENT_SQL),
    ("user_predicate_filter", q.USER_PREDICATE_FILTER_SQL),
    ("post_tag_flat_map", q.POST_TAG_FLAT_MAP_SQL),
    ("author_tag_sequence", q.AUTHOR_TAG_SEQUENCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(q, name)(spark, odd_dir), duck_odd, sql)


def test_set_laws(spark, odd_dir):
    from tessera.operators import sets
    posts = spark.read.parquet(f"{odd_dir}/feed_posts.parquet")
    a = q.authors_in_year(posts, 2025)
    b = q.authors_in_year(posts, 2026)
    assert sets.set_union(a, b).subtract(sets.set_union(b, a)).count() == 0
    assert sets.set_union(sets.set_union(a, b), a).count() == sets.set_union(a, b).count()
    inter, diff = sets.set_intersect(a, b), sets.set_except(a, b)
    assert inter.join(diff, "user_id").count() == 0
    assert inter.count() + diff.count() == a.count()
    users = spark.read.parquet(f"{odd_dir}/feed_users.parquet").select("user_id", "name")
    assert (sets.members(users, a, ["user_id"]).count()
            + sets.complement(users, a, ["user_id"]).count()) == users.count()


def test_feed_export_matches_sql_after_parsing(spark, odd_dir, duck_odd):
    got = {r.user_id: json.loads(r.json) for r in q.user_feed_json_export(spark, odd_dir).collect()}
    want = {uid: json.loads(doc) for uid, doc in duck_odd.execute(q.USER_FEED_JSON_EXPORT_SQL).fetchall()}
    assert got == want
    assert any(doc["posts"] == [] for doc in got.values())


def test_tags_ignore_case(spark):
    # Made-up posts for the test.
    posts = spark.createDataFrame(
        [(1, 10, "Visiting the #Café today #café"), (2, 11, "#CAFÉ and #tea_time2"), (3, 11, None),
         (3, 11, None), (4, 12, "no tags # here")],
        "post_id bigint, user_id bigint, content string")
    rows = {r.tag: (r.posts, r.authors) for r in q.hashtag_counts(posts).collect()}
    assert rows == {"café": (2, 2), "tea_time2": (1, 1)}


def test_adding_an_element_to_a_set(spark, odd_dir):
    from pyspark.sql import functions as F

    from tessera.operators import sets
    posts = spark.read.parquet(f"{odd_dir}/feed_posts.parquet")
    a = q.authors_in_year(posts, 2025)
    member = a.first().user_id
    assert sets.set_add(a, F.lit(member)).count() == a.count()
    assert sets.set_add(a, F.lit(-1).cast("bigint")).count() == a.count() + 1
    assert sets.union_all(a, a).count() == 2 * a.count()
