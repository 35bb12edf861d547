"""The language model: seating against exact enumeration, base counts by brute force, and better scores with context."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordenia.llm.language import packed, score_texts, seat, shares, unpacked


def stirling(customers: int) -> list[float]:
    """Generalised Stirling numbers of discount 1/2 for 0 to ``customers`` tables, by seating one customer more at a time."""
    row = [1.0]
    for seated in range(customers):
        row = [
            (row[t - 1] if t else 0.0) + (seated - t / 2) * (row[t] if t < len(row) else 0.0) for t in range(seated + 2)
        ]
    return row


@pytest.mark.parametrize(("customers", "weight"), [(2, 0.7), (6, 0.2), (40, 2.0), (40, 30.0), (120, 0.01)])
def test_tables_follow_their_exact_distribution(customers, weight):
    chances = np.array([s * weight**t for t, s in enumerate(stirling(customers))])
    chances /= chances.sum()
    draws = seat(np.full(200_000, customers), np.full(200_000, weight), np.random.default_rng(1)).astype(int)
    seen = np.bincount(draws, minlength=customers + 1) / len(draws)
    assert np.abs(seen - chances).max() < 0.006
    assert draws.mean() == pytest.approx(chances @ np.arange(customers + 1), rel=0.01)


def test_tables_of_none_one_and_very_many_customers():
    tables = seat(np.array([0, 1, 10**9]), np.array([5.0, 5.0, 5000.0]), np.random.default_rng(1))
    assert list(tables[:2]) == [0, 1]
    assert 9_000 < tables[2] < 11_000


def test_arrays_come_back_from_few_bytes():
    numbers = np.random.default_rng(1).integers(0, 2**40, 100_000)
    keys = np.sort(numbers)
    assert len(packed(keys, True)[3]) < 4 * len(keys)
    assert (unpacked(packed(keys, True)) == keys).all()
    for values in (numbers, numbers.view("u8"), numbers.astype("f4"), numbers[:0]):
        back = unpacked(packed(values))
        assert back.dtype == values.dtype and (back == values).all()
    assert all((numbers[own] % 7 == part).all() and (np.diff(numbers[own]) >= 0).all() for part, own in enumerate(shares(numbers, 7)))


def test_scores_match_brute_force_and_use_the_context(spark):
    # made-up texts: "b" always follows "a"
    texts = ["a b c a b", "A b d", "a b\ta b", "c d", "", None, "x a b", "b a"] + ["a b"] * 5
    learn = [True] * 6 + [False] * 2 + [True] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, ~F.col("doc_id").isin(6, 7)).collect()}

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [" "]

    counts = Counter(t for text, known in zip(texts, learn, strict=True) if known for t in tokens(text))
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        row, own = found[i], tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / size) for t in own))
        assert row.score < 0
    assert found[4].score == found[5].score
    assert found[8].score > found[7].score


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.train_tokens for r in score_texts(docs, F.lit(False)).collect()] == [0, 0]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
