"""Shards of equal document counts that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked, and a table of further links may be given. At first documents are
dealt out evenly. Then rounds of joins move them towards the shards of their neighbours, under the quotas of
the shards, until no round cuts fewer links. Documents with equal texts are all neighbours of each other, so
they take one label together and move as one group from then on.

In each round the quotas are shared out by how many groups of each size wish for each shard, large groups
first, then those that stay, then those that gain most links. A group whose shard is full stays, or goes to
another shard that has room for all of it. It is divided only if no shard has room for it, and then among few
shards. What is left of the quotas at the end is filled with documents without a link, so the counts of any
two shards differ by at most one.

Groups of one size, wish and home are interchangeable, so sharing the quotas works on counts, whatever the
number of groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.working import running_place, saved
from tessera.sources.tables import read_table

SHARDS = 40
#: Bytes that a document takes beside its text.
ROW_BYTES = 16
#: Rounds without fewer cut links after which propagation ends. Half of the groups may move in a round.
IDLE_ROUNDS = 4
#: Claim of a group that stays; those that move claim a shard by the logarithm of the links they gain.
STAYS = 99
_WISH = ["members", "claim", "label", "home"]


def share_quotas(wishes: Iterable[tuple[int, int, int, int, int]], quotas: list[int]) -> tuple[list[tuple], list[int]]:
    """Places for groups, of which ``wishes`` (members, claim, label, home, groups) tells how many of a size and
    home wish for a shard.

    Returns rows (members, claim, label, home, first, end, shard, n), by which the groups numbered from ``first``
    to before ``end`` among those of one wish have n members each in a shard, and the room left in each shard."""
    room, places, waiting = list(quotas), [], {}
    for *wish, groups in sorted(wishes, reverse=True):
        waiting.setdefault(wish[0], []).append((wish, groups))

    def settle(wish: list[int], shard: int, first: int, groups: int) -> int:
        end = min(groups, first + room[shard] // wish[0])
        if end > first:
            places.append((*wish, first, end, shard, wish[0]))
            room[shard] -= (end - first) * wish[0]
        return end

    for members, wished in waiting.items():
        granted = [settle(wish, wish[2], 0, groups) for wish, groups in wished]
        stayed = [settle(wish, wish[3], first, groups) for first, (wish, groups) in zip(granted, wished)]
        for first, (wish, groups) in zip(stayed, wished):
            while first < groups:
                rest, end = members, first + 1
                while rest:
                    shard = min(range(len(room)), key=lambda s: (room[s] < rest, room[s] if room[s] >= rest else -room[s]))
                    n = min(rest, room[shard])
                    if n == members:
                        end = min(groups, first + room[shard] // members)
                    places.append((*wish, first, end, shard, n))
                    room[shard] -= n * (end - first)
                    rest -= n
                first = end
    return places, room


def _homes(cells: DataFrame) -> DataFrame:
    """Size of each group and the shard that holds most of its members."""
    return cells.groupBy("text_key").agg(
        F.sum("n").alias("members"), F.max_by("shard", F.struct("n", F.xxhash64("text_key", "shard"))).alias("home"))


def _wishes(cells: DataFrame, links: DataFrame | None, turn: int) -> DataFrame:
    """The shard (``label``) that each group wishes for: the one where most of its neighbours are.

    Half of the groups, another half in each round, stay; else two neighbours would change places for ever."""
    homes = _homes(cells)
    if links is None or turn == 0:
        return homes.withColumn("label", F.col("home")).withColumn("claim", F.lit(STAYS))
    votes = (links.join(cells.select(F.col("text_key").alias("other"), "shard", "n"), "other")
             .groupBy("text_key", "shard").agg(F.sum(F.col("links") * F.col("n")).alias("votes")))
    best = votes.join(homes.select("text_key", "home"), "text_key").groupBy("text_key").agg(
        F.max(F.struct("votes", F.xxhash64("text_key", "shard", F.lit(turn)).alias("tie"), "shard")).alias("best"),
        F.coalesce(F.max(F.when(F.col("shard") == F.col("home"), F.col("votes"))), F.lit(0)).alias("votes_at_home"))
    gain = F.col("best.votes") - F.col("votes_at_home")
    moves = (gain > 0) & (F.pmod(F.xxhash64("text_key", F.lit(turn)), F.lit(2)) == 0)
    return homes.join(best, "text_key", "left").select(
        "text_key", "members", "home", F.when(moves, F.col("best.shard")).otherwise(F.col("home")).alias("label"),
        F.when(moves, F.floor(F.log2(gain)).cast("int")).otherwise(STAYS).alias("claim"))


def _move(cells: DataFrame, links: DataFrame | None, quotas: list[int], turn: int) -> tuple[DataFrame, list[int]]:
    """One round: members of groups (``text_key``, ``shard``, ``n``) after those that the quotas allow moved to
    their neighbours, and the room left in each shard."""
    groups = saved(_wishes(cells, links, turn), "groups")
    places, room = share_quotas([tuple(r) for r in groups.groupBy(*_WISH).count().collect()], quotas)
    names = [*[f"_{c}" for c in _WISH], "first", "end", "shard", "n"]
    table = cells.sparkSession.createDataFrame(pa.table(
        {name: pa.array([p[i] for p in places], pa.int64()) for i, name in enumerate(names)}))
    placed = (F.col("_group") >= F.col("first")) & (F.col("_group") < F.col("end"))
    for c in _WISH:
        placed &= F.col(c) == F.col(f"_{c}")
    return saved(running_place(groups, _WISH, ["text_key"], "_group").join(table, placed)
                 .select("text_key", F.col("shard").cast("int"), "n"), "group-cells"), room


def _cut(cells: DataFrame, links: DataFrame | None) -> int:
    """Links between different shards; a divided group counts once for each shard beyond its first."""
    apart = cells.agg(F.count("*") - F.count_distinct("text_key")).first()[0]
    if links is None:
        return apart
    homes = _homes(cells).select("text_key", "home")
    ends = links.where("text_key < other").join(homes, "text_key").join(
        homes.select(F.col("text_key").alias("other"), F.col("home").alias("other_home")), "other")
    return apart + (ends.where("home <> other_home").agg(F.sum("links")).first()[0] or 0)


def propagate(cells: DataFrame, links: DataFrame | None, quotas: list[int]) -> tuple[DataFrame, list[int]]:
    """Move groups (``text_key``, ``shard``, ``n`` members there) towards their neighbours by ``links``
    (``text_key``, ``other``, ``links``; both directions) until no round cuts fewer links.

    Returns the members of each group by shard in the best round, and the room left in each shard."""
    best, least, idle = None, None, 0
    for turn in count():
        cells, room = _move(cells, links, quotas, turn)
        cut = _cut(cells, links)
        idle = 0 if best is None or cut < least else idle + 1
        if not idle:
            best, least = (cells, room), cut
        if not cut or idle == (1 if links is None else IDLE_ROUNDS):
            return best


def _text_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Links between documents as numbers of links between their texts, in both directions."""
    a, b = links.columns
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    keys = rows.select("doc_id", "text_key")
    return saved(ends.union(ends.select("b", "a")).join(keys.withColumnRenamed("doc_id", "a"), "a").join(
        keys.select(F.col("doc_id").alias("b"), F.col("text_key").alias("other")), "b")
        .where("text_key <> other").groupBy("text_key", "other").agg(F.count("*").alias("links")), "text-links")


def shard_documents(docs: DataFrame, shards: int = SHARDS, links: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``size`` in bytes, ``text_crc32``, ``text_key``, its
    ``shard`` and its ``slot`` in that shard, counted from 0 without gaps.

    ``links`` may name further documents to keep together, as pairs of doc_id in two columns; a pair given
    twice counts twice, and pairs with a null or an unknown document are ignored. Null and empty texts are
    equal texts. Repeated rows are placed one by one."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")), "documents")
    order = ["doc_id", "text_key"]
    groups = rows.groupBy("text_key").agg((F.count("*") > 1).alias("linked"))
    if links is not None:
        links = _text_links(rows, links)
        groups = groups.join(links.select("text_key", F.lit(True).alias("_named")).distinct(), "text_key", "left") \
            .select("text_key", (F.col("linked") | F.col("_named").isNotNull()).alias("linked"))
    dealt = saved(running_place(rows, [], order, "_place").join(groups, "text_key")
                  .withColumn("shard", (F.col("_place") % shards).cast("int")).drop("_place"), "documents-dealt")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = dealt.where("linked").drop("shard", "linked")
    cells, room = propagate(dealt.where("linked").groupBy("text_key", "shard").agg(F.count("*").alias("n")), links, quotas)
    ends = Window.partitionBy("text_key").orderBy("shard")
    spans = (cells.withColumn("end", F.sum("n").over(ends)).groupBy("text_key")
             .agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("spans")))
    members = running_place(linked, ["text_key"], order, "_place").join(spans, "text_key")
    past = F.size(F.filter("spans", lambda s: s.end <= F.col("_place")))
    gathered = members.select(*rows.columns, F.element_at("spans", past + 1)["shard"].alias("shard"))
    filled = [0, *accumulate(room)]
    below = F.filter(F.array(*map(F.lit, filled[1:])), lambda end: end <= F.col("_place"))
    singles = running_place(dealt.where("NOT linked").drop("shard", "linked"), [], order, "_place") \
        .select(*rows.columns, F.size(below).alias("shard"))
    return running_place(saved(gathered.union(singles), "documents-sharded"), ["shard"], order, "slot")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document in 40 shards whose document counts differ by at most one."""
    return shard_documents(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
