"""Nearest neighbours by inner product, with cross-polytope hashing and exact reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, stored

#: Hash tables, and buckets that a query looks into in each, out of twice the padded dimension.
TABLES, PROBES = 12, 20
#: Vectors are hashed together with those whose length differs by less than about this factor.
LENGTH_STEP = 1.25
#: Vectors of a bucket, and queries for it, that one step compares.
BLOCK = 4000


def rotate(vectors: np.ndarray, table: int, seed: int = 11) -> np.ndarray:
    """Pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for round_ in signs:
        vectors, half = vectors * round_, 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), vectors.shape[1] // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(vectors.shape)
            half *= 2
    return vectors


def nearest_axes(rotated: np.ndarray, probes: int) -> np.ndarray:
    """Numbers of the signed axes nearest to each vector, nearest first."""
    both = np.concatenate([rotated, -rotated], axis=1)
    top = np.argpartition(-both, probes - 1, axis=1)[:, :probes]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(both, top, axis=1), axis=1), axis=1)


def hash_vectors(vectors: np.ndarray, longest: np.ndarray, queries: np.ndarray, tables: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (table * 2 * dimension + axis) of vectors as stored, and of those that are queries as probed.

    A further coordinate fills stored vectors up to ``longest``, the greatest
    length in their band, and is 0 for queries. The largest inner product of a
    band is then the smallest angle.
    """
    lengths = np.sqrt((vectors**2).sum(axis=1))
    width = 1 << int(vectors.shape[1]).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    asked = padded[queries]
    padded[:, vectors.shape[1]] = np.sqrt(np.maximum(longest**2 - lengths**2, 0))
    stored_in = [2 * width * t + nearest_axes(rotate(padded, t), 1) for t in range(tables)]
    probed = [2 * width * t + nearest_axes(rotate(asked, t), min(probes, 2 * width)) for t in range(tables)]
    return np.concatenate(stored_in, axis=1), np.concatenate(probed, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype("f8").reshape(len(column), -1)


def _hasher(tables: int, probes: int):
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            own, probed = hash_vectors(_matrix(batch.column(1)), batch.column(4).to_numpy(), asks, tables, probes)
            probes_of = np.zeros(len(asks), "i8")
            probes_of[asks] = probed.shape[1]
            lists = [
                pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype="i4") * tables, pa.array(own.ravel().astype("i4"))),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(probes_of)).astype("i4"), pa.array(probed.ravel().astype("i4"))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), *lists], ["vec_id", "embedding", "band", "own", "probed"])

    return hash_


def _compare(k: int):
    """Scores the queries of a block against its vectors; each query's ``k`` best leave it."""

    def compare(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        ids, vectors = block["vec_id"].to_numpy(), _matrix(block["embedding"].combine_chunks())
        query, mine, found, theirs = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
        if not len(query) or not len(found):
            return pa.table({"query_id": pa.array([], "i8"), "vec_id": pa.array([], "i8"), "score": pa.array([], "f8")})
        q, v = [], []
        for start in range(0, len(query), 500):
            scores = mine[start : start + 500] @ theirs.T
            scores[query[start : start + 500, None] == found] = -np.inf
            last = max(0, len(found) - k)
            least = np.partition(scores, last, axis=1)[:, last]
            # rounding may differ in the product's last digits, so near ties stay until the exact score decides
            a, b = np.nonzero((scores >= least[:, None] - 1e-9 * np.maximum(1, np.abs(least[:, None]))) & (scores > -np.inf))
            q.append(a + start)
            v.append(b)
        q, v = np.concatenate(q), np.concatenate(v)
        score = np.concatenate([(mine[q[i : i + 100_000]] * theirs[v[i : i + 100_000]]).sum(axis=1) for i in range(0, len(q), 100_000)] or [np.zeros(0)])
        order = np.lexsort((found[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        return pa.table({"query_id": query[q[top]], "vec_id": found[v[top]], "score": score[top]})

    return compare


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` vectors found nearest to each vector for which ``asks`` holds: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (long) and embedding. The score is the inner product;
    ties go to the smaller vec_id. Vectors that are null, zero, or hold null or
    non-finite numbers take no part, nor do those of another dimension than most,
    or without an id. Rows with the same vec_id count as one, the least in order.

    Vectors of similar length form a band. Each is in one bucket of each table:
    the signed axis nearest to it after a rotation. Queries look into the buckets
    of their nearest axes in every band; those that find fewer than ``k`` vectors
    are compared with all. Of
    equal vectors only the ``k + 1`` of least id can be among the nearest ``k``, so
    only they are stored. Large buckets are compared in blocks.
    """
    spark = vectors.sparkSession
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~odd & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    usable = stored(usable.withColumn("size", F.size("embedding")), "neighbours-usable")
    common = usable.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.col("size") == common["size"]).drop("size")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    # half steps part the bands, so vectors scaled to length 1 share one
    usable = usable.withColumn("length", length).withColumn("band", F.round(F.log("length") / math.log(LENGTH_STEP)).cast("int"))
    bands = stored(usable.groupBy("band").agg(F.max("length").alias("longest")), "neighbours-bands")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).select("vec_id", "embedding", F.lit(False).alias("asks"), "band")
    # a vector may be a query without being stored
    both = kept.unionByName(usable.where(asks).select("vec_id", "embedding", F.lit(True).alias("asks"), "band"))
    hashed = stored(
        both.join(bands, "band").select("vec_id", "embedding", "asks", "band", "longest")
        .mapInArrow(_hasher(tables, probes), "vec_id long, embedding array<double>, band int, own array<int>, probed array<int>"),
        "neighbours-hashed",
    )
    placed = hashed.where(F.size("probed") == 0).select("vec_id", "embedding", F.lit(False).alias("asks"), "band", F.explode("own").alias("bucket"))
    asked = hashed.where(F.size("probed") > 0).select("vec_id", "embedding", F.lit(True).alias("asks"), F.explode("probed").alias("bucket"))
    sizes = stored(
        placed.groupBy("band", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        .join(asked.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("turns")), "bucket"),
        "neighbours-buckets",
    )
    own, every = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.col(n))), lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    blocks = placed.join(sizes, ["band", "bucket"]).withColumn("part", F.explode(own("parts"))).withColumn("turn", F.explode(every("turns"))).unionByName(
        asked.join(sizes, "bucket").withColumn("part", F.explode(every("parts"))).withColumn("turn", F.explode(own("turns")))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = stored(
        blocks.select("band", "bucket", "part", "turn", "vec_id", "embedding", "asks").groupBy("band", "bucket", "part", "turn")
        .applyInArrow(_compare(k), result).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
        "neighbours-found",
    )
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = stored(hashed.where(F.size("probed") > 0).join(enough, "vec_id", "left_anti").select("vec_id", "embedding", F.lit(True).alias("asks")), "neighbours-short")
    if n_short := short.count():
        every_vector = hashed.where(F.size("probed") == 0).select("vec_id", "embedding", F.lit(False).alias("asks"))
        counts = lambda df: df.withColumn("parts", F.lit(-(-every_vector.count() // BLOCK))).withColumn("turns", F.lit(-(-n_short // BLOCK)))
        whole = counts(every_vector).withColumn("part", F.explode(own("parts"))).withColumn("turn", F.explode(every("turns"))).unionByName(
            counts(short).withColumn("part", F.explode(every("parts"))).withColumn("turn", F.explode(own("turns")))
        )
        rest = whole.select("part", "turn", "vec_id", "embedding", "asks").groupBy("part", "turn").applyInArrow(_compare(k), result)
        found = found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    return nearest_vectors(read_rows(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
