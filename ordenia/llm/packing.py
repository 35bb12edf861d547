"""Shards of near equal size, packed by best-fit decreasing with equal texts kept together."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, running_total, stored, text_key

#: Crates that a shard's content is first packed into; it bounds what the last step places.
CRATES_PER_SHARD = 128
#: Crates that one stretch of small groups fills on average.
CRATES_PER_STRETCH = 8


class SpaceTree:
    """Bins in a balanced search tree (a treap), ordered by the space they have left."""

    def __init__(self) -> None:
        self._root: list | None = None  # [(space, bin), priority, left, right]

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._merge(left[3], right)
            return left
        right[2] = self._merge(left, right[2])
        return right

    def add(self, space: int, bin_: int) -> None:
        priority = (bin_ * 2654435761 + space * 40503) % 4294967291
        left, right = self._split(self._root, (space, bin_))
        self._root = self._merge(self._merge(left, [(space, bin_), priority, None, None]), right)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least space that still holds ``need``."""
        left, right = self._split(self._root, (need, -1))
        found = right
        while found is not None and found[2] is not None:
            found = found[2]
        if found is not None:
            _, right = self._split(right, (found[0][0], found[0][1] + 1))
        self._root = self._merge(left, right)
        return found and found[0]


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[int]:
    """Bin of each size, for sizes in falling order; a size over ``capacity`` has a bin of its own."""
    tree, bins = SpaceTree(), 0
    for size in sizes:
        space, bin_ = tree.take_tightest(size) or (max(capacity, size), bins)
        bins = max(bins, bin_ + 1)
        tree.add(space - size, bin_)
        yield bin_


def fewest_bytes(sizes: list[int], n_bins: int) -> list[int]:
    """Bins of ``sizes`` (in falling order) at the least capacity found for which ``n_bins`` suffice."""
    low = max([-(-sum(sizes) // n_bins), *sizes[:1]])
    high = 2 * low
    best = list(best_fit(sizes, high))
    while low < high:
        capacity = (low + high) // 2
        bins = list(best_fit(sizes, capacity))
        if max(bins, default=0) < n_bins:
            best, high = bins, capacity
        else:
            low = capacity + 1
    return best


def _fill_crates(capacity: int):
    """Packs each stretch's groups, which arrive in falling order of size; it holds open crates only."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch, tree, crates = None, SpaceTree(), 0
        for batch in batches:
            out = []
            for own, size in zip(batch["stretch"].tolist(), batch["bytes"].tolist(), strict=True):
                if own != stretch:
                    stretch, tree, crates = own, SpaceTree(), 0
                space, crate = tree.take_tightest(size) or (capacity, crates)
                crates = max(crates, crate + 1)
                tree.add(space - size, crate)
                out.append(f"{own}/{crate}")
            yield batch[["key", "piece", "bytes"]].assign(crate=out)

    return fill


def pack_documents(docs: DataFrame, n_shards: int, crates_per_shard: int = CRATES_PER_SHARD) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``n_shards`` shards of near equal bytes.

    Returns doc_id, size, text_crc32, shard and slot (its place in the shard,
    from 0). Rows with equal texts form a group that stays in one shard; only a
    group larger than an even share of all bytes is divided. A null text has no
    bytes and forms a group of its own. Repeated rows each keep a slot, and an
    empty table gives no rows.

    Groups smaller than a crate are packed into crates in parallel, largest
    first, each into the fullest crate that still holds it. Crates and larger
    groups, whose number only ``n_shards`` and ``crates_per_shard`` bound, are
    then packed into the shards the same way.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(8).cast("long")).alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            text_key(F.col("text")).alias("key"),
        ),
        "packing-rows",
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = max(1, math.ceil(total / n_shards))
    # fewer groups than shards can be larger than an even share
    split = (
        rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > share)
        .select("key", (F.ceil(F.col("bytes") / share) * crates_per_shard).alias("pieces"))
    )
    rows = rows.join(F.broadcast(split), "key", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0).cast("long"))
    ).drop("pieces")

    crate_bytes = max(1, math.ceil(share / crates_per_shard))
    stretches = max(1, n_shards * crates_per_shard // CRATES_PER_STRETCH)
    groups = stored(rows.groupBy("key", "piece").agg(F.sum("size").alias("bytes")), "packing-groups")
    large = groups.where(F.col("bytes") >= crate_bytes)
    small = groups.where(F.col("bytes") < crate_bytes).withColumn("stretch", F.pmod(F.xxhash64("key"), F.lit(stretches)))
    crates = stored(
        small.repartition("stretch").sortWithinPartitions("stretch", F.desc("bytes"), "key", "piece")
        .mapInPandas(_fill_crates(crate_bytes), "key binary, piece long, bytes long, crate string")
        .unionByName(large.withColumn("crate", F.concat_ws("-", F.hex("key"), "piece"))),
        "packing-crates",
    )
    shard_of = _place(spark, crates.groupBy("crate").agg(F.sum("bytes").alias("bytes")), n_shards)
    placed = crates.join(F.broadcast(shard_of), "crate").select("key", "piece", "shard")
    parts = max(1, math.isqrt(n_rows // n_shards))
    sharded = stored(
        rows.join(placed, ["key", "piece"])
        .select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "key"), F.lit(parts)).alias("part")),
        "packing-shards",
    )
    order = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    return running_total(sharded, ["shard"], "part", order, F.lit(1).cast("long"), "slot").drop("part")


def _place(spark: SparkSession, crates: DataFrame, n_shards: int) -> DataFrame:
    """Shard of each crate; their number depends on the shards asked for, not on the documents."""
    items = crates.orderBy(F.desc("bytes"), "crate").collect()
    shards = fewest_bytes([r["bytes"] for r in items], n_shards)
    rows = [(r["crate"], s) for r, s in zip(items, shards, strict=True)]
    return spark.createDataFrame(rows, "crate string, shard int")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, for readers that each take one shard."""
    return pack_documents(read_rows(spark, sf_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
