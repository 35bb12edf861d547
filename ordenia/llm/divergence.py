"""Audit how the words of each source differ from those of its language and of its other sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, stored

#: Documents of a language that hold a term, at least, for the term to be compared.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Each byte's part in a term: letters in lower case, bytes of non-ASCII characters as they are, all else a gap.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes of a text that are split at once, and terms of sources that a task holds before it hands them on.
SPLIT_BYTES, HELD_TERMS = 1 << 20, 600_000


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text in order, in lists that bound the memory of a very long text."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _rows(lang: str, sources: dict[str, Counter], docs: Counter) -> pa.Table:
    """A row for each term of a language, with its counts by source, and one without a term that names all sources."""
    names, sizes = pa.array(sources, pa.string()), [len(n) for n in sources.values()]
    number = {term: i for i, term in enumerate(docs)}
    term = np.fromiter(chain.from_iterable(map(number.__getitem__, n) for n in sources.values()), "i8", sum(sizes))
    count = np.fromiter(chain.from_iterable(n.values() for n in sources.values()), "i8", sum(sizes))
    order = np.argsort(term, kind="stable")
    ends = [0, *np.cumsum(np.bincount(term, minlength=len(number))), sum(sizes) + len(names)]
    source = np.concatenate([np.repeat(np.arange(len(names)), sizes)[order], np.arange(len(names))])
    lists = [names.take(pa.array(source)), pa.array(np.concatenate([count[order], np.zeros(len(names), "i8")]))]
    columns = [pa.array([*number, None], pa.binary()), pa.array([*docs.values(), 0]), *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), v) for v in lists)]
    return pa.table([pa.repeat(lang, len(number) + 1), *columns], ["lang", "term", "docs", "sources", "counts"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of every term of a language and its occurrences by source, as far as this task has read."""
    held: dict[str, tuple[dict[str, Counter], Counter]] = {}
    size = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, (sources, docs) in held.items():
            yield from _rows(lang, sources, docs).to_batches(max_chunksize=20_000)
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            sources, docs = held.setdefault(lang, ({}, Counter()))
            n = sources.setdefault(source, Counter())
            size -= len(n)
            own: set[bytes] = set()
            for terms in _terms(text):
                n.update(terms)
                own.update(terms)
            docs.update(own)
            size += len(n)
            if size > HELD_TERMS:
                yield from hand_on()
                size = 0
    yield from hand_on()


def _div(a: Column, b: Column) -> Column:
    """Whole part of a quotient of whole numbers."""
    return F.call_function("div", a, b)


def share(count: Column, total: Column) -> Column:
    """1 + floor(10**9 * count / total), exact for totals up to 2.9 * 10**14; ``count`` is at most ``total``."""
    first = count * 32_000
    return _div(first, total) * 31_250 + _div(first % total * 31_250, total) + 1


def divergence(p: Column, q: Column) -> Column:
    """How far two shares lie apart, as a term of the triangular discrimination."""
    return _div((p - q) * (p - q), p + q)


def _add_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources, by their places in the language, summed over the terms of a batch."""
    for batch in batches:
        lang, shares = batch.columns
        for name in lang.unique():
            lists = shares.filter(pc.equal(lang, name))
            p = lists.flatten().to_numpy().reshape(len(lists), -1)
            for i in range(p.shape[1] - 1):
                own, others = p[:, i : i + 1], p[:, i + 1 :]
                value = ((own - others) ** 2 // (own + others)).sum(axis=0)
                of = [pa.repeat(name, len(value)), np.full(len(value), i), np.arange(i + 1, p.shape[1]), value]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in of], ["lang", "a", "b", "value"])


def kept_terms(found: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``least`` documents of a language: their counts by source, and their spelling.

    ``found`` has lang, digest, term, docs, and counts by sources. Only digests
    are shuffled for terms that are too rare. Each other digest then gets its
    least and greatest term; where those differ, terms share a digest, and just
    its rows are told apart by the term itself (``split``).
    """
    found = found.where("term is not null")
    frequent = stored(found.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs"), "divergence-frequent")
    spelled = stored(
        found.select("lang", "digest", "term").join(frequent, ["lang", "digest"]).groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high")),
        "divergence-terms",
    )
    # dealt by digest once, before counts by source take a row each
    own = (
        found.join(spelled, ["lang", "digest"])
        .select("lang", "digest", F.when(F.col("low") != F.col("high"), F.col("term")).alias("split"), "docs", "sources", "counts")
        .repartition("lang", "digest").select("lang", "digest", "split", "docs", F.posexplode(F.arrays_zip("sources", "counts")).alias("i", "of"))
    )
    counts = own.groupBy("lang", "digest", "split", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("n"), F.sum(F.when(F.col("i") == 0, F.col("docs"))).alias("docs"))
    held = counts.groupBy("lang", "digest", "split").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held")
    )
    return stored(held.where(F.col("docs") >= least).drop("docs"), "divergence-counts"), spelled


def compare_sources(
    docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """How far the terms of each source of ``docs`` (lang, source, text) diverge: lang, source, part, item, value, rank.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case. Those
    in at least ``least`` documents of a language are compared by their smoothed
    share of all of them, in whole numbers. Rows of part ``pair`` give the
    divergence from each other source of the language, and rows of part ``term``
    the ``top`` terms that a source uses more than its language does. Ties rank
    by item. Null text, lang and source count as empty, repeated rows each time,
    and a source without terms has the smoothed shares alone. No rows give none.

    A row of counts holds one entry for each source of its language; the result
    has a row for every two of them.
    """
    empty = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    counted = docs.select(*empty, F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, term binary, docs long, sources array<string>, counts array<bigint>"
    )
    found = stored(counted.withColumn("digest", digest(F.col("term"))), "divergence-found")
    terms, spelled = kept_terms(found, least)

    sums = terms.select("lang", F.explode("held").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = found.where("term is null").select("lang", F.explode("sources").alias("source")).distinct().join(sums, ["lang", "source"], "left").join(kept, "lang", "left")
    count = F.coalesce("n", F.lit(0)) + 2 * F.coalesce("kept", F.lit(0))
    langs = stored(
        groups.select("lang", "source", count.alias("total"), F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("kept", F.lit(0)).alias("kept"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), (F.sum("n") + 2 * F.first("kept")).alias("total")),
        "divergence-sources",
    )
    shares = stored(
        terms.join(langs, "lang").select(
            "lang", "digest", "split", share(F.col("n") + 2, F.col("total")).alias("q"),
            F.transform("sources", lambda s: F.struct(
                s["source"].alias("source"), F.col("held")[s["source"]].isNotNull().alias("held"),
                share(F.coalesce(F.col("held")[s["source"]], F.lit(0)) + 2, s["total"]).alias("p"),
            )).alias("sources"),
        ),
        "divergence-shares",
    )

    apart = (
        shares.select("lang", F.col("sources.p").alias("p")).mapInArrow(_add_pairs, "lang string, a long, b long, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    )
    both = apart.select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("of"), "value").select("lang", "of.*", "value")
    names = langs.select("lang", F.posexplode("sources.source").alias("a", "source"), F.col("sources.source").alias("items"))
    pairs = names.select("lang", "a", "source", F.posexplode("items").alias("b", "item")).where("a != b").join(both, ["lang", "a", "b"], "left")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    ranked = by_value.orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0))).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    # all that could still be among the top when ties are broken get their text
    more = shares.select("lang", "digest", "split", "q", F.explode("sources").alias("s")).where("s.held and s.p > q")
    best = more.select("lang", "s.source", "digest", "split", divergence(F.col("s.p"), F.col("q")).alias("value")).withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top)
    named = best.join(spelled, ["lang", "digest"]).select("lang", "source", F.lit("term").alias("part"), F.coalesce("split", "low").cast("string").alias("item"), "value")
    return pairs.unionByName(named.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence between all sources of each language, and the terms that set each source apart."""
    return compare_sources(read_rows(spark, sf_dir, "documents"))
