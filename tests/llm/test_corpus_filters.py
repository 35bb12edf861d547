"""Rules, ranking, secrets and urls on small rows built here. All texts and credentials are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordenia.llm.ranking import score_documents
from ordenia.llm.rules import binomial_tail, judge_documents, repeated_words
from ordenia.llm.secrets import KINDS, mask_secrets, scan_secrets
from ordenia.llm.urls import judge_urls

DOCS = "doc_id long, text string, lang string, n_words string"


def plain(n, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize(
    "text, counts",
    [
        (None, (0, 0, 0, 0, 0)),
        ("", (0, 0, 0, 0, 0)),
        (" \t\n", (0, 0, 0, 0, 0)),
        ("a b c a b c", (6, 6, 0, 0, 6)),
        ("a a a a", (4, 4, 0, 0, 4)),
        ("x\ny\nx\n \n\nx", (4, 4, 0, 2, 0)),
        ("é# <b>\u00a0c", (2, 7, 3, 0, 0)),
        ("a b c d e a b c f", (9, 9, 0, 0, 6)),
    ],
)
def test_text_counts(spark, text, counts):
    docs = spark.createDataFrame([(1, text, None, "clash")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    row = judge_documents(docs, labels).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
    assert row.base_failed and not row.kept


def test_binomial_tail_is_exact(spark):
    cases = [(0, 600, 0.01), (3, 900, 0.01), (40, 1000, 0.05), (900, 1000, 0.05)]
    rows = spark.createDataFrame(cases, "k long, n long, p double").select("*", binomial_tail(F.col("k"), F.col("n"), F.col("p")).alias("v"))
    for k, n, p, v in rows.collect():
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1
        assert v == pytest.approx(exact, rel=1e-8)


def labelled(spark, n_good, n_bad):
    docs = [(i, plain(60, i), "x", None) for i in range(n_good)]
    docs += [(n_good + i, " | ".join(plain(60, i).split()), "x", None) for i in range(n_bad)]
    labels = [(i, int(i < n_good)) for i in range(n_good + n_bad)] + [(None, 1), (0, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")


def test_cutoffs_need_enough_labels(spark):
    few = judge_documents(*labelled(spark, 50, 20))
    assert few.where("kept").count() == 70
    many = judge_documents(*labelled(spark, 240, 30))
    assert many.where("kept").count() == 240 and many.where("kept").agg(F.max("doc_id")).first()[0] == 239


def test_a_rule_that_good_documents_break_proves_nothing(spark):
    docs, labels = labelled(spark, 300, 30)
    # a fifth of the good documents look like the bad ones
    docs = docs.withColumn("text", F.when((F.col("doc_id") < 300) & (F.col("doc_id") % 5 == 0), F.concat("text", F.lit(" |" * 60))).otherwise(F.col("text")))
    assert judge_documents(docs, labels).where("doc_id < 300 and not kept and not base_failed").count() <= 15


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdef", k=n)) for n in (3, 10, 40, 200)] + [" ".join(map(str, range(70_000))) + " 5 6 7"]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", repeated_words(F.split("text", " ")).alias("n"))
    for i, n in found.collect():
        ws = texts[i].split()
        windows = [tuple(ws[j : j + 3]) for j in range(len(ws) - 2)]
        times = Counter(windows)
        assert n == len({j + k for j, w in enumerate(windows) if times[w] > 1 for k in range(3)})


def test_ranking_separates_held_out_rows(spark):
    docs, labels = labelled(spark, 80, 40)
    extra = spark.createDataFrame([(None, None, None, None), (5, "", None, None), (5, "", None, None)], DOCS)
    scored = score_documents(docs.unionByName(extra), labels, F.col("doc_id") % 2 == 0).select("row.doc_id", "row.text", "score").collect()
    assert len(scored) == 123 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id < 80) for r in scored if r.text)


def test_ranking_without_labels_keeps_all(spark):
    docs, labels = labelled(spark, 5, 0)
    assert {r.score for r in score_documents(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}


# every credential below is made up
KEY = "aB3" + "xY7/" * 9 + "q"
SECRETS = [
    ("password = hunter2hunter2", "assign:0:25"),
    ("token=abc token: abcdefgh", "assign:10:25"),
    ("é API_KEY='abcdefgh'", "assign:2:19"),
    ("AKIA" + "B" * 11, ""),
    ("AKIA" + "B" * 12, "access:0:16"),
    ("f" * 31 + " " + "0" * 40, "hex:32:72"),
    (f"see {KEY} alone", ""),
    (f"AKIA{'B' * 12} {KEY}", f"access:0:16,key:17:{17 + len(KEY)}"),
    (f"AKIA{'B' * 12}{' ' * 400}{KEY}", "access:0:16"),
    ("10.0.0.1 then secret: abcdefgh", "endpoint:0:8,assign:14:30"),
    ("10.0.0.1 alone", ""),
    (None, ""),
    ("", ""),
]


def test_secret_spans(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SECRETS)] * 2, "doc_id long, text string")
    found = scan_secrets(docs).collect()
    assert len(found) == 2 * len(SECRETS)
    for row in found:
        assert ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in row.found) == SECRETS[row.doc_id][1]


def test_masking_joins_overlapping_spans(spark):
    docs = spark.createDataFrame([("x password=" + "0" * 40 + " y", 1, 54), ("plain", 2, 5), (None, 3, None)], "text string, doc_id long, n_chars long")
    assert {(r.doc_id, r.text, r.n_chars) for r in mask_secrets(docs).collect()} == {(1, "x [secret] y", 12), (2, "plain", 5), (3, None, None)}


RULES = [("org", "/", "allow"), ("b.org", "/e/", "block"), ("b.org", "/e/x", "allow"), ("b.org", "/e/x", "allow"), ("com", "/é", "block")]


def judged(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_match_brute_force(spark):
    rng = random.Random(4)
    hosts, paths = ["b.org", "a.B.org", "xb.org", "org", "x.com", "com", "b.net", "..org"], ["", "/", "/e", "/e/", "/e/x", "/e/xy?q", "/e/y#/e/x", "/é1", "/f"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "b.org/e/", "a://b.org/e/x://c"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(tuple(r) for r in judge_urls(pages, rules).collect())
    assert got == sorted((i, *judged(u)) for i, u in [*enumerate(urls), (0, urls[0])])
    assert judge_urls(pages.limit(0), rules).count() == 0
