"""Merkle manifest of documents: one root for all, and for each a proof that it is among them, unchanged."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.llm.common import ascii_lower, read_rows, running_total, stored

#: Nodes below one node.
FAN_OUT = 8
#: Levels that a task derives from its own leaves, so it proves up to FAN_OUT ** OWN_LEVELS leaves.
OWN_LEVELS = 5
#: Number of the tree whose leaves are the roots of all others.
ROOTS = -1

Nodes = dict[int, str]


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _sizes(n: int) -> list[int]:
    """Nodes on each level of a tree of ``n`` leaves, from the leaves to the root."""
    sizes = [n]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FAN_OUT))
    return sizes


def missing(places: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Coordinates (level, place) of the nodes that the proofs of some leaves of a tree need beyond those leaves.

    Each is named once, however many leaves need it, and none that follows from the leaves.
    """
    found = []
    for level, size in enumerate(_sizes(n)[:-1]):
        runs = np.unique(places // FAN_OUT)
        needed = (runs[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        found += [(level, int(i)) for i in np.setdiff1d(needed[needed < size], places)]
        places = runs
    return found


def climb(leaves: Nodes, sizes: list[int], given: dict[tuple[int, int], str]) -> list[Nodes]:
    """Nodes on and beside the paths of ``leaves`` on each level of ``sizes``; ``given`` holds the missing ones."""
    rows = [dict(leaves)]
    for level, size in enumerate(sizes[:-1]):
        own = rows[-1]
        runs = {i // FAN_OUT for i in own}
        own |= {i: digest for (at, i), digest in given.items() if at == level}
        rows.append({run: _digest([own[i] for i in range(run * FAN_OUT, min((run + 1) * FAN_OUT, size))]) for run in runs})
    return rows


def siblings(rows: list[Nodes], sizes: list[int], place: int) -> Iterator[tuple[list[str], list[str]]]:
    """Nodes before and after a leaf's own in its run, level by level."""
    for row, size in zip(rows, sizes[:-1]):
        run = place // FAN_OUT * FAN_OUT
        yield [row[i] for i in range(run, place)], [row[i] for i in range(place + 1, min(run + FAN_OUT, size))]
        place //= FAN_OUT


def fold(leaf: str, path: list[tuple[list[str], list[str]]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in path:
        leaf = _digest([*before, leaf, *after])
    return leaf


def _firsts(table: pa.Table, *columns: str) -> list[int]:
    return [table[c][0].as_py() for c in columns]


def _top(own_levels: int):
    """The one node above all leaves of a part."""

    def top(part: pa.Table) -> pa.Table:
        tree, number, n = _firsts(part, "tree", "part", "leaves")
        sizes = _sizes(n)[: own_levels + 1]
        ((place, digest),) = climb(dict(zip(part["place"].to_pylist(), part["leaf"].to_pylist())), sizes, {})[-1].items()
        return pa.table({"tree": [tree], "level": [len(sizes) - 1], "place": [place], "digest": [digest], "part": [number], "leaves": [n]})

    return top


def grow(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, level, place, digest), one level of each tree, and all nodes above them."""
    found = level = nodes
    while True:
        several = level.groupBy("tree").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        above = (
            level.join(several, "tree").groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / FAN_OUT).alias("place"))
            .agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
        )
        level = stored(above, "manifest-nodes")
        if level.isEmpty():
            return found
        found = found.unionByName(level)


def _fetch_list(trees: int, span: int):
    """Coordinates of the nodes that each part must fetch, in its own tree and in that of the roots."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, part, n in zip(*(batch.column(c).to_pylist() for c in ("tree", "part", "leaves"))):
                within = [(tree, *at) for at in missing(np.arange(part * span, min((part + 1) * span, n)), n)]
                found = np.array([*within, *((ROOTS, *at) for at in missing(np.array([tree]), trees))], "i8").reshape(-1, 3)
                columns = [np.full(len(found), tree), np.full(len(found), part), *found.T]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["of", "part", "tree", "level", "place"])

    return wanted


def _prove(trees: int):
    """Proofs of all leaves of a part, from the leaves themselves and the nodes fetched for them."""

    def prove(part: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, n = _firsts(part, "tree", "leaves")
        given: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
        for at, level, place, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest"))):
            given[at == ROOTS][level, place] = digest
        places, leaves = part["place"].to_pylist(), part["leaf"].to_pylist()
        sizes, above = _sizes(n), _sizes(trees)
        rows = climb(dict(zip(places, leaves)), sizes, given[False])
        roots = climb({tree: rows[-1][0]}, above, given[True])
        last = list(siblings(roots, above, tree))
        paths = ([*siblings(rows, sizes, place), *last] for place in places)
        found = [(_digest([d for before, after in path for d in (*before, *after)]), fold(now, path)) for path, now in zip(paths, part["now"].to_pylist())]
        proofs, folded = zip(*found)
        ends = [pa.repeat(digest, len(places)) for digest in (rows[-1][0], roots[-1][0])]
        return pa.Table.from_arrays([part["doc_id"], part["leaf"], *ends, pa.array(proofs), pa.array(folded)], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return prove


def leaf_digest(text: Column) -> Column:
    """Digest of a document with the given text: each value after its length in bytes, or ``-`` for null."""
    values = [F.col("doc_id").cast("string"), F.col("source"), F.col("lang"), F.col("n_chars").cast("string"), text]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def prove_documents(docs: DataFrame, text_now: Column, own_levels: int = OWN_LEVELS) -> DataFrame:
    """A proof for each row of ``docs`` (doc_id, source, lang, n_chars, text), checked against the text as it is now.

    The documents of each language, in order of doc_id, are the leaves of a tree
    in which every eight nodes in a row have one above them; the trees' roots
    (subroot) are the leaves of the last one. ``proof_sha256`` sums up the nodes
    beside a document's path to ``root``, and ``folded_root`` is where that path
    leads from ``text_now``; the document is ``verified`` if both are the same.

    Null values differ from empty ones, and null is a language of its own, the
    first. Null ids come first, and repeated rows are leaves each. No rows, no proofs.
    A task proves up to eight to the power of ``own_levels`` documents at once.
    """
    leaf = leaf_digest(F.col("text"))
    hashed = stored(docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(text_now.eqNullSafe(F.col("text")), leaf).otherwise(leaf_digest(text_now)).alias("now")), "manifest-leaves")
    counts = hashed.groupBy("lang").agg(F.count("*").alias("leaves"))
    # no lang sorts before null, whose flag is false
    langs = stored(
        counts.agg(F.array_sort(F.collect_list(F.struct(F.col("lang").isNotNull().alias("named"), "lang", "leaves"))).alias("langs"))
        .select(F.posexplode("langs").alias("tree", "of")).select(F.col("tree").cast("long").alias("tree"), F.col("of.lang").alias("name"), "of.leaves"),
        "manifest-langs",
    )
    trees = langs.count()
    order = ["doc_id", "leaf"]
    dealt = stored(
        hashed.join(langs, F.col("lang").eqNullSafe(F.col("name"))).drop("lang", "name").repartitionByRange("tree", *order)
        .withColumn("range", F.spark_partition_id()),
        "manifest-ranges",
    )
    placed = running_total(dealt, ["tree"], "range", [F.col(c) for c in order], F.lit(1).cast("long"), "place").drop("range")
    leaves = stored(placed.withColumn("part", F.floor(F.col("place") / FAN_OUT**own_levels)), "manifest-places")

    tops = stored(
        leaves.groupBy("tree", "part").applyInArrow(_top(own_levels), "tree long, level long, place long, digest string, part long, leaves long"), "manifest-tops"
    )
    nodes = grow(tops.select("tree", "level", "place", "digest"))
    subroots = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    roots = stored(subroots.select(F.lit(ROOTS).cast("long").alias("tree"), F.lit(0).cast("long").alias("level"), F.col("tree").alias("place"), "digest"), "manifest-roots")
    wanted = tops.select("tree", "part", "leaves").mapInArrow(_fetch_list(trees, FAN_OUT**own_levels), "of long, part long, tree long, level long, place long")
    fetched = wanted.join(nodes.unionByName(grow(roots)), ["tree", "level", "place"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    proofs = leaves.groupBy("tree", "part").cogroup(fetched.groupBy("of", "part")).applyInArrow(
        _prove(trees), f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs of all documents, where every third text has since lost its capitals."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return prove_documents(read_rows(spark, sf_dir, "documents"), F.when(changed, ascii_lower(F.col("text"))).otherwise(F.col("text")))
