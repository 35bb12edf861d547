"""Sharding, mixing, near copies, neighbours, pieces and the language model on small rows built here."""

import random
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ordenia.llm.language import score_texts
from ordenia.llm.mixing import mix_sources
from ordenia.llm.neardup import group_copies
from ordenia.llm.neighbours import nearest_vectors
from ordenia.llm.packing import best_fit, pack_documents
from ordenia.llm import pieces
from ordenia.llm.pieces import LONG, PieceModel, decode_ids, encode_texts, piece_digests, read_model

DOCS = "doc_id long, text string, source string, slot string"


def text(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def test_best_fit_takes_the_tightest_bin():
    assert list(best_fit([6, 5, 4, 3, 2], 10)) == [0, 1, 0, 1, 1]
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 60) for _ in range(500)), reverse=True)
    bins, want = [], []
    for size in sizes:
        fits = [(100 - used, b) for b, used in enumerate(bins) if used + size <= 100]
        b = min(fits)[1] if fits else len(bins)
        bins += [0] * (b == len(bins))
        bins[b] += size
        want.append(b)
    assert list(best_fit(sizes, 100)) == want


def test_shards_are_even_and_keep_equal_texts(spark):
    rows = [(i, text(20 + i % 50, i), None, None) for i in range(300)] + [(i, "same words", None, None) for i in range(20)] + [(None, None, None, None)] * 2
    packed = pack_documents(spark.createDataFrame(rows, DOCS), 5).toPandas()
    assert len(packed) == len(rows)
    total = packed.groupby("shard")["size"].sum()
    assert len(total) == 5 and total.max() <= 1.02 * total.min()
    assert (packed.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()
    for _, slots in packed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_a_group_larger_than_a_shard_is_divided(spark):
    rows = [(i, "x" * 100, None, None) for i in range(600)] + [(i, text(10, i), None, None) for i in range(100)]
    total = pack_documents(spark.createDataFrame(rows, DOCS), 4).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(total) == 4 and total.max() < 1.05 * total.min()
    assert pack_documents(spark.createDataFrame([], DOCS), 4).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, text(1 + i % 40, i), s, None) for i in range(400) for s in ("a", "b", "c", None)] + [(1, None, "b", None), (2, "", "z", None)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and (mix["taken"] <= 3 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    # weights 5, 2, 1 for a, b, c, then 5 and 2 for z (no words) and the null source; a stops at 3 times its size
    assert by["target"].tolist()[:3] == pytest.approx([by["size"].iloc[0] * x for x in (2.0, 0.8, 0.4)])
    assert (abs(by["taken"] - by["target"]) <= 3).all()
    again = mix_sources(docs.repartition(7)).toPandas()
    order = ["doc_id", "source", "size", "taken"]
    assert sorted(map(repr, mix[order].values.tolist())) == sorted(map(repr, again[order].values.tolist()))


def test_mix_goes_on_after_a_document_that_does_not_fit(spark):
    # a part of 0.43 and 0.57 of each source is sampled, which its short documents can fill
    rows = [(i, "w " * (5 + i % 80), s, None) for i in range(200) for s in "ab"] + [(1000, "w " * 6000, s, None) for s in "ab"]
    for seed in range(2):
        by = mix_sources(spark.createDataFrame(rows, DOCS), seed=seed).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
        assert len(by) == 2 and all(abs(r.taken - r.target) <= 85 for r in by)


def test_near_copies_share_a_class(spark):
    base = text(200, 1).split()
    chain = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (50, 100, 150)]
    rows = [(9, " ".join(base)), (4, " ".join(base)), *zip((5, 6, 7), chain), (2, text(200, 2)), (1, " ".join(base[:100]) + " " + text(100, 3))]
    rows += [(20, None), (21, None), (22, ""), (23, "a b"), (24, "a b"), (25, "a c"), (None, "only")]
    found = {(r.doc_id, r.class_id, r.is_first) for r in group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(d, c) for d, c, _ in found} == {
        (9, 4), (4, 4), (5, 4), (6, 4), (7, 4), (2, 2), (1, 1), (20, 20), (21, 20), (22, 22), (23, 23), (24, 23), (25, 25), (None, None)
    }
    assert {d for d, c, first in found if first} == {4, 2, 1, 20, 22, 23, 25, None}


def test_near_copies_with_a_repeated_passage_share_a_class(spark):
    rows = []
    for i in range(30):
        base = [f"{i}w{j}" for j in range(200)]
        other = [w + "x" if j in (100, 130, 160) else w for j, w in enumerate(base)]
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(other[:60] * 300 + other[60:]))]
    found = group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in found)


def test_large_family_of_near_copies_matches_brute_force(spark):
    base = text(120, 5).split()
    rng = random.Random(2)
    rows = []
    for i in range(300):
        own = list(base)
        for at in rng.sample(range(120), 2):
            own[at] = f"w{i}x{at}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(w[i : i + 5]) for i in range(116)} for w in (r[1].split() for r in rows)]
    group = list(range(300))
    for i in range(300):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if group[i] != group[j] and both >= 0.8 * (232 - both):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group)) and len(set(group)) > 1


def test_neighbours_reach_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 32)) + 2 * rng.normal(size=(15, 32)).repeat(100, axis=0)
    vectors *= rng.uniform(0.5, 2, (1500, 1))
    vectors[700:800] = vectors[700]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [1.0]), (None, [1.0] * 32), (0, vectors[0].tolist())]
    rows = [*enumerate(vectors.tolist()), *odd]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    assert len(found) == 75 * 20 and not found["vec_id"].ge(5000).any()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        assert np.allclose(rows["score"], scores[rows["vec_id"]], atol=1e-9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(rows["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_neighbours_are_complete_in_small_tables_and_beside_a_long_vector(spark):
    rng = np.random.default_rng(1)
    few = spark.createDataFrame(list(enumerate(rng.normal(size=(15, 64)).tolist())), "vec_id long, embedding array<double>")
    assert nearest_vectors(few, F.lit(True)).count() == 15 * 14
    vectors = rng.normal(size=(1500, 64))
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    vectors[1] *= 10
    found = nearest_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    best = {(q * 20, v) for q, row in enumerate(np.argsort(-scores)[:, :20]) for v in row}
    assert len(found) == 75 * 20 and len(best & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(best)


PIECES = [None, "", " ", "  two  spaces ", "▁ mark", "line\nfeed\r\n", "é 漢字 😀 ①", "</s> <0x41> <unk>", "\x00", "a" * (LONG + 50), text(300, 7)]


def test_pieces_equal_the_library(spark):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_texts(spark.createDataFrame(list(enumerate(PIECES)), "doc_id long, text string"), model)
    for row in encoded.collect():
        whole = (PIECES[row.doc_id] or "").encode()
        assert row.ids == library.encode(PIECES[row.doc_id] or "")
        assert b"".join(whole[a:b] for a, b in zip(row.starts, row.ends)) == whole
    decoded = decode_ids(encoded.select("doc_id", "ids"), model).collect()
    assert all(r.text == library.decode(library.encode(PIECES[r.doc_id] or "")) for r in decoded)


def test_piece_digests_equal_the_library(spark, monkeypatch):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*PIECES, text(3000, 1)]
    for row in piece_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.n_tokens == len(ids) and row.n_bytes == len((texts[row.doc_id] or "").encode())
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
    own = PieceModel(model)
    normal = own.normalise("  a b\n\nc   d e" * 20)[0]
    whole = sum(own.segments(normal), [])
    monkeypatch.setattr(pieces, "CHUNK", 5)
    parts = list(own.segments(normal))
    assert len(parts) > 20 and sum(parts, []) == whole


def test_character_map_keeps_source_places():
    nfkc = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = PieceModel(nfkc.serialized_model_proto() + b"\x0a\x09\x0a\x05<unk>\x18\x02")
    rng = random.Random(3)
    for _ in range(300):
        source = "".join(rng.choices("ab ①ｱﾞé\u0301 ﬁ\t漢Å", k=12))
        assert model.normalise(source)[0] == nfkc.normalize(source)
    out, starts = model.normalise("①  ﬁx")
    assert (out, starts.tolist()) == ("▁1▁fix", [0, 0, 3, 5, 5, 8, 9])


def test_language_model_prefers_what_it_has_seen(spark):
    rows = [(i, "the cat sat on the mat") for i in range(50)] + [(100, "the cat sat"), (101, "sat cat the"), (102, "zz yy xx"), (103, None), (103, "")]
    scored = {(r.doc_id): r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert scored[100].score > scored[101].score > scored[102].score
    assert (scored[100].n_tokens, scored[100].n_known, scored[102].n_known, scored[103].n_tokens) == (4, 4, 1, 1)
    # 50 texts of 7 tokens; 6 different, the end included
    assert scored[103].base_score == pytest.approx(np.log10(51 / 357))


def test_language_model_learns_rare_pairs(spark):
    # each pair is 3 of 180,000 tokens; both orders of the same words differ only in their pairs
    rows = [(i, " ".join(f"a{i * 30 + j} b{i * 30 + j}" for j in range(30))) for i in range(1000)] * 3
    rows += [(5000, "a7 b7 a8 b8"), (5001, "b7 a7 b8 a8")]
    scored = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 5000).where("doc_id >= 5000").collect()}
    assert scored[5000].n_known == scored[5001].n_known == 5
    assert scored[5000].score > scored[5001].score + 1


def test_language_model_without_training_rows(spark):
    rows = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0)]
