"""Merkle proofs, against a tree built whole, node by node."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordenia.llm.manifest import missing, prove_documents

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, part int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """Root and each leaf's (before, after) on every level."""
    paths, spans, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(row) > 1:
        runs = [range(i, min(i + 8, len(row))) for i in range(0, len(row), 8)]
        for run in runs:
            for i in run:
                for below in spans[i]:
                    paths[below].append(([row[j] for j in run if j < i], [row[j] for j in run if j > i]))
        spans = [[b for i in run for b in spans[i]] for run in runs]
        row = [digest(*(row[i] for i in run)) for run in runs]
    return row[0], paths


def brute(rows, now):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            path = path + above
            folded = leaf((*row[:4], now(row)))
            for before, after in path:
                folded = digest(*before, folded, *after)
            out.append((row[0], leaf(row), subroot, root, digest(*(d for b, a in path for d in b + a)), folded, folded == root))
    return out


def rows(n):
    found = [(i * 7 % 1000, "web", ("en", "es", None, "Ñ", "")[min(i % 9, 4)], i, f"Text {i} é" if i % 4 else "plain") for i in range(n)]
    return [*found, (None, None, "en", None, None), (5000, "", "only", 0, ""), (5001, None, "en", None, "Twice"), (5001, None, "en", None, "Twice")]


@pytest.mark.parametrize(("n", "levels"), [(0, 5), (150, 5), (150, 1), (601, 2)])
def test_equals_the_whole_tree(spark, n, levels):
    docs = spark.createDataFrame([(*r, "l", 1, "t") for r in rows(n)], DOCS)
    got = prove_documents(docs, F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")), levels).collect()
    want = brute(rows(n), lambda r: r[4].lower() if r[4] is not None and r[0] is not None and r[0] % 3 == 0 else r[4])
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_language_and_one_document(spark):
    one = [(1, "web", "en", 2, "hi")]
    got = prove_documents(spark.createDataFrame([(*r, "l", 1, "t") for r in one], DOCS), F.col("text")).collect()
    assert [tuple(r) for r in got] == brute(one, lambda r: r[4]) and got[0]["proof_sha256"] == digest()
    assert prove_documents(spark.createDataFrame([], DOCS), F.col("text")).count() == 0


def test_missing_nodes_are_named_once():
    assert missing(np.arange(10), 10) == []
    assert missing(np.array([0, 1, 9]), 20) == [(0, i) for i in (2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15)] + [(1, 2)]
