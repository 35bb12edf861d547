"""Group near copies: ProbMinHash signatures, banding, exact verification and connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, stored, text_key, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts at the least similarity meet in at least one band but for 3 in a million pairs.
BANDS, BAND_ROWS = 32, 5
#: Texts of a bucket that are compared at once, with as many others.
BLOCK = 1000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of five words and the text it is in; a shorter text is one shingle."""
    lengths = np.diff(np.concatenate([[0], ends]))
    counts = np.maximum(lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(len(ends)), counts)
    at = np.arange(len(text)) + np.repeat(ends - lengths - (np.cumsum(counts) - counts), counts)
    padded, stop = np.append(hashes, np.zeros(SHINGLE_WORDS, "u8")), ends[text]
    out = np.zeros(len(text), "u8")
    for i in range(SHINGLE_WORDS):
        out = _mix(out + np.where(at + i < stop, padded[at + i], np.uint64(i)) + np.uint64(0x9E3779B97F4A7C15))
    return out, text


def prob_minhash(items: np.ndarray, weights: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``size`` item hashes per text.

    Every item of a text arrives again and again, at times of a Poisson process
    whose rate is its weight, each time at a random place of the signature; the
    first to arrive at a place stays. Two texts agree at a place with the chance
    of their probability Jaccard similarity. Items whose next arrival comes after
    all places of their text are settled are dropped.
    """
    times = np.full(n_texts * size, np.inf)
    first = np.zeros(n_texts * size, "u8")
    clock, turn = np.zeros(len(items)), 0
    while len(items):
        turn += 1
        draw = _mix(items + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        clock = clock - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        place = text * size + (_mix(draw) % np.uint64(size)).astype("i8")
        np.minimum.at(times, place, clock)
        won = times[place] == clock
        first[place[won]] = items[won]
        live = np.unique(text) if turn > 1 else np.arange(n_texts)
        settled = np.zeros(n_texts)
        settled[live] = times.reshape(n_texts, size)[live].max(axis=1)
        stay = clock < settled[text]
        items, weights, text, clock = items[stay], weights[stay], text[stay], clock[stay]
    return first.reshape(n_texts, size)


def _bands(signed: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures."""
    bands = np.zeros((len(signed), BANDS), "u8")
    for i in range(BAND_ROWS):
        bands = _mix(bands + signed[:, i::BAND_ROWS] + np.uint64(i + 1))
    return bands


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands and distinct shingles of each text, given the hashes of its words.

    A text has the bands of two signatures: one in which every distinct shingle
    weighs the same, and one in which a shingle weighs 1 + ln(its repeats). Bands
    of the second that equal the first's are null.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            column = batch.column(batch.num_columns - 1)
            ends = np.cumsum(column.value_lengths().to_numpy())
            found, text = shingles(column.flatten().to_numpy().view("u8"), ends)
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[: len(found)])
            items, text, times = found[new], text[new], np.diff(np.append(new, len(found)))
            filled = np.bincount(text, minlength=batch.num_rows)
            # without repeated shingles all weights are 1, and both signatures are the same
            repeats = np.bincount(text, times > 1, batch.num_rows) > 0
            own = repeats[text]
            bands = np.concatenate([
                _bands(prob_minhash(items, np.ones(len(items)), text, batch.num_rows, BANDS * BAND_ROWS)),
                _bands(prob_minhash(items[own], 1 + np.log(times[own]), text[own], batch.num_rows, BANDS * BAND_ROWS)),
            ], axis=1)
            held = np.repeat([filled > 0, repeats], BANDS, axis=0).T
            known = np.concatenate([np.zeros((batch.num_rows, BANDS), bool), bands[:, :BANDS] == bands[:, BANDS:]], axis=1)
            lists = [
                pa.ListArray.from_arrays(np.append(0, np.cumsum(held.sum(axis=1))).astype("i4"), pa.array(bands[held].view("i8"), mask=known[held])),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(filled)).astype("i4"), pa.array((items >> np.uint64(32)).astype("u4").view("i4"))),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], [*batch.schema.names[:-1], "bands", "shingles"])


def _buckets(texts: DataFrame) -> DataFrame:
    every = texts.select("key", F.posexplode("bands").alias("at", "hash")).where("hash is not null")
    return every.select("key", (F.col("at") % BANDS).alias("band"), "hash")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose distinct shingles have at least the given Jaccard similarity."""
    own = lambda k: texts.select(F.col("key").alias(k), F.col("shingles").alias(f"of_{k}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(own("a"), "a").join(own("b"), "b").where(both >= similarity * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """key and group (the least key that links lead to), for every key in ``links`` (a, b).

    Each round, a key takes the least group among its neighbours', and then the
    group of that group, so that long chains halve.
    """
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "neardup-links")
    groups = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "neardup-groups")
    while True:
        near = both.join(groups.select(F.col("key").alias("b"), "group"), "b").groupBy(F.col("a").alias("key")).agg(F.min("group").alias("near"))
        closer = groups.join(near, "key").select("key", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        further = groups.select(F.col("key").alias("group"), F.col("group").alias("next"))
        moved = stored(closer.join(further, "group", "left").select("key", "old", F.coalesce("next", "group").alias("group")), "neardup-groups")
        groups = moved.drop("old")
        if moved.where("old != group").isEmpty():
            return groups


def link_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """key and group for each of ``texts`` (key, bands, shingles) that is linked to another.

    Texts that agree in a band are candidates. First each is compared with the
    least and the greatest key of its buckets, which settles buckets of up to
    three texts and joins most large ones. Only where a larger bucket still holds
    several groups are its texts compared with those of the other groups, in
    blocks, and just the links found leave a block. So every two groups that any
    candidate pair links are joined, without a row for each pair.
    """
    buckets = _buckets(texts)
    shared = (
        buckets.groupBy("band", "hash").agg(F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most"))
        .where("n > 1")
    )
    members = stored(buckets.join(shared, ["band", "hash"]), "neardup-buckets")
    pairs = stored(
        members.select("key", F.explode(F.array("least", "most")).alias("end")).where("key != end").select(*_pair("key", "end")).distinct(),
        "neardup-pairs",
    )
    links = stored(verified(pairs, texts, similarity), "neardup-verified")
    groups = connected(links)

    placed = (
        members.where("n > 3").select("band", "hash", "n", "key").join(groups, "key", "left")
        .withColumn("group", F.coalesce("group", "key"))
    )
    several = placed.groupBy("band", "hash").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    blocks = F.ceil(F.col("n") / BLOCK)
    open_ = stored(
        placed.join(several, ["band", "hash"]).withColumn("block", F.pmod(F.xxhash64("key"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("band", "hash", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "key", "group"),
        "neardup-open",
    )
    more = stored(
        open_.join(texts.select("key", "shingles"), "key").groupBy("band", "hash", "low", "high")
        .applyInArrow(_links_between_groups(similarity), "a binary, b binary").distinct(),
        "neardup-verified",
    )
    return groups if more.isEmpty() else connected(links.unionByName(more))


def _links_between_groups(similarity: float):
    """Compares all texts of a block with those of other groups; one link for each text and group it belongs to."""

    def find(block: pa.Table) -> pa.Table:
        keys, lists = block["key"].combine_chunks(), block["shingles"].combine_chunks()
        group = np.unique(block["group"].to_numpy(), return_inverse=True)[1]
        sizes = lists.value_lengths().to_numpy().astype("i8")
        text = np.repeat(np.arange(len(sizes)), sizes)
        _, column, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = seen[column] > 1
        text, column = text[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        text, column = text[order], column[order]
        both = np.zeros((len(sizes), len(sizes)))
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            own = slice(*np.searchsorted(column, [start, start + 4096]))
            holds = np.zeros((len(sizes), 4096), "f4")
            holds[text[own], column[own] - start] = 1
            both += holds @ holds.T
        near = (both >= similarity * (sizes[:, None] + sizes - both)) & (group[:, None] != group)
        a, b = np.nonzero(near)
        _, one = np.unique(a * len(sizes) + group[b], return_index=True)
        return pa.table({"a": keys.take(pa.array(a[one])), "b": keys.take(pa.array(b[one]))})

    return find


def group_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, text_key and class_id for each row of ``docs`` (doc_id, text).

    class_id is the least doc_id among documents linked by equal texts or by
    texts whose sets of five-word shingles have a Jaccard similarity of at least
    ``similarity``, directly or through others. ``is_first`` marks the documents
    whose doc_id and text stand for their class. Candidates agree in a band when
    repeated shingles weigh more, or when all weigh the same, so that a passage
    repeated in one text alone hides no copy; in the comparison each counts once. A text of fewer
    than five words is one shingle; texts without words equal only the same text,
    and null texts each other. Repeated rows each return a row.
    """
    hashed = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(hashed.mapInArrow(_sign, f"doc_id {kind}, key binary, bands array<bigint>, shingles array<int>"), "neardup-signed")
    groups = link_texts(signed.drop("doc_id").dropDuplicates(["key"]), similarity)
    placed = stored(
        signed.select("doc_id", "key").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key")), "neardup-placed"
    )
    first = placed.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return placed.join(first, "group").select(
        "doc_id", F.col("key").alias("text_key"), F.col("first.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))).alias("is_first"),
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies that each document belongs to."""
    return group_copies(read_rows(spark, sf_dir, "documents")).select("doc_id", "class_id", "is_first")
