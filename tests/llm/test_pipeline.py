"""The stages of the corpus pipeline on small rows built here, one by one and in a row."""

import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline as pipeline
from ordenia.llm.pieces import read_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def rows(*texts, first=0, source="a"):
    return [(first + i, t, "x", source, None if t is None else len(t), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents 0 to 119 good, 200 to 239 bad, near copies of some good ones, and labels."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [prose(80, i) for i in range(120)]
    bad = [" | ".join(prose(80, 1000 + i).split()) for i in range(40)]
    copies = [good[i] + " end" for i in range(10)]
    # the credential is made up
    docs = rows(*good) + rows(*bad, first=200) + rows(*copies, first=300, source="b") + rows(prose(80, 7000) + " password=hunter2hunter2", first=400)
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(120)] + [(200 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_bad_documents_go(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = pipeline.keep_good(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(120), *range(300, 310), 400]


def test_one_of_each_group_of_copies_stays(spark, corpus):
    one, other = prose(100, 1), prose(100, 2)
    docs = spark.createDataFrame(
        rows(other, one, one + " x", one, None, None, "", "") + rows(one, first=1) + [(None, other, None, None, None, None)], DOCS
    )
    kept = pipeline.drop_copies(spark, docs, corpus)
    assert kept.columns == docs.columns
    # repeated rows are copies as well; null texts and empty ones are groups of their own
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(0, other), (1, one)]
    assert Counter(r.text for r in kept.collect() if not r.text) == {None: 1, "": 1}
    assert pipeline.drop_copies(spark, docs.limit(0), corpus).count() == 0


def test_secrets_are_hidden_and_all_documents_stay(spark, corpus):
    # made-up credentials
    texts = ["see password = hunter2hunter2 now", "plain words", "plain words", None, "", "AKIA" + "B" * 16]
    docs = spark.createDataFrame(rows(*texts), DOCS)
    found = {r.doc_id: r for r in pipeline.hide_secrets(spark, docs, corpus).collect()}
    assert [found[i].text for i in range(6)] == ["see [secret] now", "plain words", "plain words", None, "", "[secret]"]
    assert found[0].n_chars == len("see [secret] now") and found[0]._row == "clash"


def test_mix_repeats_rows_up_to_three_times(spark, corpus):
    docs = rows(*(prose(10 + i % 30, i) for i in range(100))) + rows(*(prose(200, i) for i in range(50)), first=500, source="b")
    docs += rows(*[""] * 20, first=900) + rows(None, None, first=950) + rows(prose(20, 5), prose(20, 5), first=960, source=None)
    mixed = pipeline.mix(spark, spark.createDataFrame(docs, DOCS), corpus)
    assert mixed.columns == DOCS.replace("long", "").replace("string", "").replace(" ", "").split(",")
    times = Counter(r.doc_id for r in mixed.collect())
    assert times and max(times.values()) <= 3
    words = {i: len((t or "").split()) for i, t, *_ in docs}
    # the smaller source weighs more, so it is taken in full three times
    assert sum(n * words[i] for i, n in times.items() if i < 500) == 3 * sum(words[i] for i in range(100))


def test_all_stages_in_a_row(spark, corpus):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    encoded = pipeline.run(spark, corpus).collect()
    ids = {r.doc_id for r in encoded}
    # bad documents and copies are gone, and the one source left is taken once
    assert ids == {*range(120), 400} and len(encoded) == len(ids)
    texts[400] = texts[400].replace("password=hunter2hunter2", "[secret]")
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in encoded)
