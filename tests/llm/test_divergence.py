"""Divergence of sources, against the same sums done term by term."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordenia.llm import divergence
from ordenia.llm.divergence import compare_sources

DOCS = "lang string, source string, text string, n string, digest int, term string"


def brute(rows, least, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    far = lambda p, q: (p - q) * (p - q) // (p + q)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: c for (g, s), c in counts.items() if g == lang}
        own[None] = sum(own.values(), Counter())
        total = {s: sum(c[t] for t in kept) + 2 * len(kept) for s, c in own.items()}
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // total[s] for t in kept} for s, c in own.items()}
        for s in own:
            if s is None:
                continue
            pairs = [(-sum(far(share[s][t], share[o][t]) for t in kept), o.encode(), o) for o in own if o not in (s, None)]
            terms = [(-far(share[s][t], share[None][t]), t.encode(), t) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms)[:top], 1)}
    return out


def rows():
    rng = random.Random(5)
    words = ["Sol", "luna", "MAR", "río", "Ärger", "x", "don't", "a1b", "日本", "ß", "é\x7fz", "cat", "dog", "tie", "toe"]
    found = [(lang, s, " ".join(rng.choices(words[i:], k=rng.randint(0, 30)))) for lang in ("en", "de") for i, s in enumerate("abc") for _ in range(25)]
    return [*found, ("en", None, None), ("en", "quiet", "123 ;"), (None, "a", "only here"), (None, None, ""), ("fr", "a", "seul")] + [("en", "a", "Sol sol")] * 3


@pytest.mark.parametrize("digest", [F.xxhash64, lambda t: F.length(t).cast("long")], ids=["digests apart", "digests that collide"])
def test_equals_term_by_term_sums(spark, digest):
    docs = spark.createDataFrame([(*r, "n", 1, "t") for r in rows()], DOCS)
    got = compare_sources(docs, least=5, top=4, digest=digest).collect()
    want = brute(rows(), 5, 4)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_memory_bounds_change_nothing(spark, monkeypatch):
    batches = [pa.RecordBatch.from_pylist([{"lang": a or "", "source": b or "", "text": (c or "").encode()} for a, b, c in rows()])]

    def counted():
        n = Counter()
        for batch in divergence._count_terms(iter(batches)):
            for r in batch.to_pylist():
                n[r["lang"], r["term"]] += r["docs"]
                n.update({(r["lang"], r["term"], s): c for s, c in zip(r["sources"], r["counts"])})
        return n

    whole = counted()
    monkeypatch.setattr(divergence, "SPLIT_BYTES", 7)
    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    assert counted() == whole


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], DOCS)).count() == 0
