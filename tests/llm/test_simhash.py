"""SimHash fingerprints and their links, against one bit and one pair at a time."""

import random
import re

import numpy as np
import xxhash

from ordenia.llm import simhash
from ordenia.llm.simhash import fingerprint, link_documents, link_prints, near_pairs

DOCS = "doc_id long, text string, bits string, n int, fingerprint string"


def brute_print(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Least member of each fingerprint's component."""
    least = {p: p for p in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and least[b] < least[a]:
                    least[a], moved = least[b], True
    return least


def clustered(n, seed):
    rng = random.Random(seed)
    found = {0}
    while len(found) < n:
        base = rng.choice(sorted(found)) if rng.random() < 0.6 else rng.getrandbits(64)
        found.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    return sorted(found)


def test_near_pairs():
    prints = clustered(700, 2)
    for radius in (0, 1, 2, 3, 5):
        a, b = near_pairs(np.array(prints, "u8"), radius)
        want = {(i, j) for i, x in enumerate(prints) for j, y in enumerate(prints) if i < j and (x ^ y).bit_count() <= radius}
        assert set(zip(a.tolist(), b.tolist())) == want and len(a) == len(want)
    assert [len(x) for x in near_pairs(np.zeros(0, "u8"), 2)] == [0, 0]


def test_links_over_blocks(spark, monkeypatch):
    prints = clustered(400, 3)
    signed = [p - (p >> 63 << 64) for p in prints]
    want = groups(signed, 2)
    for block in (2048, 16):
        monkeypatch.setattr(simhash, "BLOCK", block)
        found = {r["key"]: r["group"] for r in link_prints(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()}
        assert {p: found.get(p, p) for p in signed} == want


def test_documents(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdEFGé日", k=rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    long_text = " ".join(word() for _ in range(800))
    texts += [long_text, long_text + " end", long_text.replace(" ", "\n\t", 50), None, "", " \r\n", "one", "ONE", "two words", "A\xa0b c\x85d e"] + ["same again and again"] * 30
    docs = list(enumerate(texts, 10)) + [(10, texts[0]), (None, "one"), (None, "nobody else")]
    prints = {t: brute_print(t) for _, t in docs}
    least = groups(sorted(set(prints.values())), 2)
    component = {}
    for i, t in docs:
        key = least[prints[t]]
        component[key] = min((x for x in (component.get(key), i) if x is not None), default=None)
    monkeypatch.setattr(simhash, "SPLIT_BYTES", 50)
    assert [fingerprint((t or "").encode()) for t in texts] == [prints[t] for t in texts]
    got = link_documents(spark.createDataFrame([(i, t, "b", 1, "f") for i, t in docs], DOCS)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(((i, f"{prints[t]:016x}", component[least[prints[t]]]) for i, t in docs), key=key)


def test_no_documents(spark):
    assert link_documents(spark.createDataFrame([], DOCS)).count() == 0
