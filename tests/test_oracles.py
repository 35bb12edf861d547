"""Registered jobs against the DuckDB SQL kept beside them, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import duck
from ordenia.plans import  search


def test_top_terms_within_bounds(spark, sf001):
    freq = {r["termino"]: r["documentos"] for r in search.search_term_frequencies(spark, sf001).collect()}
    n = duck(sf001).execute("SELECT count(*) FROM clientes").fetchone()[0]
    top = {r["termino"]: r["documentos_aprox"] for r in search.search_top_terms_approx(spark, sf001).collect()}
    assert len(top) == 100
    kth = sorted(freq.values(), reverse=True)[99]
    for t, est in top.items():
        assert abs(est - freq[t]) <= 0.01 * n
        assert freq[t] >= kth - 0.02 * n
    for t, c in freq.items():
        if c > kth + 0.02 * n:
            assert t in top
