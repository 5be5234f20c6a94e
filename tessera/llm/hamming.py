"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and codes are filed under the value of each segment. A search
first looks up its own segment values, then all values one bit away, then two, and so on. After
radius r every code within ``segments * (r + 1) - 1`` bits has been met, so a search ends as soon as
its kth neighbour is no farther than that; the others go on.

Equal codes are one entry with their smallest ids, so a code shared by very many rows costs no more
than a rare one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.working import saved, shuffle_width
from tessera.sources.tables import read_table

NEIGHBOURS = 10
SEGMENTS = 4
SEGMENT_BITS = 16


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector's signs: bit i is set if value i is above zero. Missing values count
    as zero; a null vector has no code."""
    bits = [F.when((F.get(vector, F.lit(i)) > 0) & ~F.isnan(F.get(vector, F.lit(i))),
                   F.lit((1 << i) - (1 << 64 if i == 63 else 0))).otherwise(0) for i in range(SEGMENTS * SEGMENT_BITS)]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return F.when(vector.isNotNull(), bits[0].cast("long"))


def _segments(code: Column) -> Column:
    mask = F.lit((1 << SEGMENT_BITS) - 1)
    return F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned(code, s * SEGMENT_BITS).bitwiseAND(mask)
                              .cast("int").alias("value")) for s in range(SEGMENTS)])


def _flips(radius: int) -> Column:
    """All segment values with ``radius`` bits set, as a constant."""
    values = [str(sum(1 << i for i in bits)) for bits in combinations(range(SEGMENT_BITS), radius)]
    return F.split(F.lit(",".join(values)), ",").cast("array<int>")  # folded into one value


def nearest_codes(codes: DataFrame, searches: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each row of ``searches`` (id, code) the ``neighbours`` rows of ``codes`` (id, code) with the
    smallest Hamming distance, other than itself: rows (id, neighbour, distance, place), place from 1.

    Equal distances go by the smaller id. Rows without an id or code are neither searched nor found.
    Repeated rows (equal id and code) count once, in both tables; an id with several codes has a row for
    each, and these are neighbours like any others. With fewer rows than asked for, all are returned."""
    codes = saved(codes.select("id", "code").dropna().distinct(), "distinct-codes")
    wanted = min(neighbours + 1, codes.count())  # a search also finds itself
    smallest = Window.partitionBy("code").orderBy("id")
    entries = saved(codes.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= wanted)
                    .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    table = saved(entries.select("code", F.get("ids", F.lit(0)).alias("first_id"), F.size("ids").alias("held"),
                                 F.inline(_segments(F.col("code")))), "code-segments")
    searches = searches.select("id", "code").dropna()
    going = saved(searches.select(F.col("code").alias("search"), F.lit(64).alias("bound")).distinct(), "searches")
    search, nearest = Window.partitionBy("search"), Window.partitionBy("search").orderBy("distance", "first_id")
    so_far = nearest.rowsBetween(Window.unboundedPreceding, 0)
    met, ended = None, []
    for radius in range(SEGMENT_BITS + 1):
        if going.isEmpty():
            break
        probes = going.repartition(shuffle_width(codes)).select("search", "bound", F.inline(_segments(F.col("search")))) \
            .select("search", "bound", "segment", "value", F.explode(_flips(radius)).alias("flip")) \
            .select("search", "bound", F.col("segment").alias("_segment"), F.col("value").bitwiseXOR(F.col("flip")).alias("_value"))
        distance = F.bit_count(F.col("search").bitwiseXOR(F.col("code")))
        new = probes.hint("merge").join(table, (F.col("segment") == F.col("_segment")) & (F.col("value") == F.col("_value"))
                          & (distance <= F.col("bound"))).select("search", "code", "first_id", "held", distance.alias("distance"))
        closest = (new if met is None else new.union(met)).distinct() \
            .withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= wanted).drop("_n")
        state = saved(closest.withColumn("_held", F.sum("held").over(so_far)).withColumn("bound", F.coalesce(
            F.min(F.when(F.col("_held") >= wanted, F.col("distance"))).over(search), F.lit(64))).drop("_held"), "neighbours")
        covered = SEGMENTS * (radius + 1) - 1
        ended.append(state.where(F.col("bound") <= covered).select("search", "code", "distance"))
        met = state.where(F.col("bound") > covered).drop("bound")
        bounds = state.select("search", F.col("bound").alias("_bound")).distinct()
        going = saved(going.join(bounds, "search", "left").select("search", F.coalesce("_bound", "bound").alias("bound"))
                      .where(F.col("bound") > covered), "searches")
    if not ended:
        return searches.select("id", F.col("id").alias("neighbour"), F.lit(0).alias("distance"), F.lit(0).alias("place")) \
            .where("false")
    pairs = reduce(DataFrame.union, ended).join(entries, "code").select("search", "distance", F.explode("ids").alias("neighbour"))
    ranked = Window.partitionBy("id", "search").orderBy("distance", "neighbour")
    itself = (F.col("id") == F.col("neighbour")) & (F.col("distance") == 0)
    return searches.distinct().join(pairs, (F.col("code") == F.col("search")) & ~itself) \
        .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= neighbours) \
        .select("id", "neighbour", "distance", "place")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors by sign code of every vector whose id is divisible by 20."""
    codes = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
