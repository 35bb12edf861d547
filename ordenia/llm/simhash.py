"""Link near copies by SimHash fingerprints, compared bit by bit for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.llm.common import look_up, read_rows, stored
from ordenia.llm.neardup import connected

SHINGLE_WORDS, SEED = 3, 42
#: Bits in which linked fingerprints differ at most.
RADIUS = 2
#: Fingerprints that a task compares with each other at once, about.
BLOCK = 2048
#: Bytes of a text that are split into words at once.
SPLIT_BYTES = 1 << 20

LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
FULL = np.uint64(2**64 - 1)


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of a text's shingles, in pieces that bound the memory of a very long text."""
    text, start, words = text.translate(LOWER), 0, []
    size, several = SHINGLE_WORDS, False
    while start < len(text):
        # any gap may end a piece; most are spaces or line ends
        end = min((e for e in (text.find(gap, start + SPLIT_BYTES) for gap in (b" ", b"\n")) if e >= 0), default=len(text))
        words += text[start:end].split()
        start = end
        if len(words) >= size:
            joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), "u8", len(words) - size + 1)
            words, several = words[1 - size :], True
    if words and not several:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], "u8")


def _bits(numbers: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each number, the lowest first."""
    return np.unpackbits(numbers.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: bytes) -> int:
    """64 bits, each 1 if it is set in over half of the hashes of the text's shingles; 0 without words."""
    votes, n = np.zeros(64, "i8"), 0
    for hashes in _shingle_hashes(text):
        votes += _bits(hashes).sum(axis=0, dtype="i8")
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = np.array([fingerprint(t.as_py() or b"") for t in batch.column(1)], "u8")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed.view("i8"))], ["doc_id", "bits"])


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of fingerprints that differ in at most ``radius`` bits, the earlier place first.

    Bit i of all fingerprints lies in plane i, 64 fingerprints to a number. So one
    step tells for 64 of them where they differ from another in a bit, and adds
    that to their distances, whose binary digits lie in planes as well. The
    distances start so high that the first too many carries out of the last digit.
    A number is dropped as soon as all 64 distances in it have done so.
    """
    n = len(prints)
    planes = np.ascontiguousarray(np.packbits(np.pad(_bits(prints), ((0, -n % 64), (0, 0))).T, axis=1, bitorder="little")).view("<u8")
    digits = radius.bit_length()
    found = []
    for first in range(0, n, 512):
        own = np.arange(first, min(first + 512, n))
        one = np.repeat(own, planes.shape[1] - own // 64)
        block = np.concatenate([np.arange(i // 64, planes.shape[1]) for i in own])
        bits, far = prints[one], np.zeros(len(one), "u8")
        count = [np.full(len(one), FULL if 2**digits - 1 - radius >> d & 1 else 0, "u8") for d in range(digits)]
        for i in range(64):
            carry = planes[i][block] ^ (np.uint64(0) - (bits >> np.uint64(i) & np.uint64(1)))
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            far |= carry
            if i % 8 == 7:
                stay = far != FULL
                one, block, bits, far = one[stay], block[stay], bits[stay], far[stay]
                count = [c[stay] for c in count]
        row, bit = np.nonzero(_bits(~far))
        a, b = one[row], block[row] * 64 + bit
        found.append((a[(a < b) & (b < n)], b[(a < b) & (b < n)]))
    return tuple(np.concatenate(x) if found else np.zeros(0, "i8") for x in (zip(*found) if found else ((), ())))


def _link(radius: int):
    """Links each fingerprint of a block to the first of those that it is joined to there."""

    def link(block: pa.Table) -> pa.Table:
        prints = np.unique(block["bits"].to_numpy().view("u8"))
        a, b = near_pairs(prints, radius)
        first, before = np.arange(len(prints)), None
        while before is None or (first != before).any():
            before = first.copy()
            least = np.minimum(first[a], first[b])
            np.minimum.at(first, a, least)
            np.minimum.at(first, b, least)
            first = first[first]
        linked = np.flatnonzero(first != np.arange(len(prints)))
        return pa.table({"a": prints[first[linked]].view("i8"), "b": prints[linked].view("i8")})

    return link


def link_prints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """key and group of each of the distinct ``prints`` (bits) that is linked to another, directly or through others.

    Fingerprints that differ in ``radius`` bits agree in one of ``radius`` + 1
    parts. So those that begin a part alike are compared; how many bits they
    share follows from their number, to make groups of about ``BLOCK``. Larger
    groups are cut into blocks, and every two blocks compared.
    """
    width = 64 // (radius + 1)
    shared = min(width, max(0, (prints.count() // BLOCK).bit_length()))
    parts = F.array(*(F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("bits", i * width).bitwiseAND(2**shared - 1).alias("start")) for i in range(radius + 1)))
    placed = prints.select("bits", F.inline(parts))
    sizes = placed.groupBy("part", "start").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("blocks"))
    cut = (
        placed.join(sizes, ["part", "start"]).withColumn("block", F.pmod(F.xxhash64("bits"), F.col("blocks")))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("part", "start", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "bits")
    )
    return connected(cut.groupBy("part", "start", "low", "high").applyInArrow(_link(radius), "a long, b long").distinct())


def link_documents(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for each row of ``docs`` (doc_id, text).

    A fingerprint sums up the hashes of all runs of three words, repeated ones
    each time, with A-Z in lower case; a text of one or two words is one run.
    component_id is the least doc_id among documents whose fingerprints differ
    in at most ``radius`` bits, directly or through others. Null texts, empty
    ones and those of gaps alone have fingerprint zero and are linked like any
    other. Repeated rows each return a row; null ids stand for no component.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_sign, f"doc_id {kind}, bits long"), "simhash-signed")
    prints = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "simhash-prints")
    groups = link_prints(prints.select("bits"), radius).withColumnRenamed("key", "bits")
    linked = prints.join(groups, "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    least = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    found = stored(linked.join(least, "group").select("bits", "component_id", "n"), "simhash-components")
    return look_up(signed, found, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of near copies that it belongs to."""
    return link_documents(read_rows(spark, sf_dir, "documents"))
