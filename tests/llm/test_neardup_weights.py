"""Signatures of weighted shingles, against the exact probability Jaccard similarity."""

import numpy as np

from ordenia.llm.neardup import group_copies, prob_minhash


def exact(a, b):
    """Sum over shared items of 1 / (sum over all items of the larger of the weight ratios)."""
    ratio = lambda w, i, j: w.get(i, 0) / w[j]
    return sum(1 / sum(max(ratio(a, i, j), ratio(b, i, j)) for i in a | b) for j in a.keys() & b.keys())


def test_agreement_estimates_probability_jaccard():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 2**63, 60).astype("u8")
    for low, high in ((0, 60), (10, 50), (30, 45)):
        a = {i: 1 + np.log(n) for i, n in zip(items[:high].tolist(), rng.integers(1, 200, high))}
        b = {i: a.get(i, 1.0) * (1 if i % 3 else 4) for i in items[low:].tolist()}
        size = 20_000
        both = [np.array([*a, *b], "u8"), np.array([*a.values(), *b.values()]), np.repeat([0, 1], [len(a), len(b)])]
        signed = prob_minhash(*both, 2, size)
        assert abs((signed[0] == signed[1]).mean() - exact(a, b)) < 4 * 0.5 / size**0.5


def test_a_passage_repeated_in_one_text_hides_no_copy(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    rows = []
    for k in range(30):
        base = words(f"w{k}x", 100)
        rows += [(2 * k, " ".join(base)), (2 * k + 1, " ".join(base + base[-12:] * 300))]
    got = {r["doc_id"]: r["class_id"] for r in group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i // 2 * 2 for i in range(60)}
