"""Postings index: words, phrases, column changes and tracked changes."""

from __future__ import annotations

from ordenia.functions.expressions import like_trigrams, query_tokens
from ordenia.operators import fulltext, listing
from ordenia.plans import search


def keys(df, key="k"):
    return sorted(r[key] for r in df.collect())


def rows(spark):
    data = [(1, "Almacén central norte"), (2, "norte, central"), (3, "almacenes centrales"), (4, None)]
    return spark.createDataFrame(data, "k int, t string")


def test_word_and_phrase(spark):
    df = rows(spark)
    index = fulltext.build_index(df, "k", ["t"])
    assert keys(fulltext.contains(df, index, "k", "CENTRAL")) == [1, 2]
    assert keys(fulltext.contains(df, index, "k", "central norte")) == [1]
    assert keys(fulltext.contains(df, index, "k", "norte central")) == [2]
    assert keys(fulltext.contains(df, index, "k", "almacen")) == []


def test_positions_sorted_and_per_column(spark):
    df = spark.createDataFrame([(1, "b a b", "a")], "k int, x string, y string")
    index = fulltext.build_index(df, "k", ["x", "y"])
    got = {(r["columna"], r["termino"]): r["posiciones"] for r in index.collect()}
    assert got == {("x", "b"): [0, 2], ("x", "a"): [1], ("y", "a"): [0]}


def test_tracked_changes_equal_rebuild(spark):
    df = rows(spark)
    index = fulltext.build_index(df, "k", ["t"])
    changes = spark.createDataFrame(
        [(1, 5, "DELETE", None), (4, 2, "UPDATE", "central"), (4, 1, "UPDATE", "norte"), (9, 1, "INSERT", "central sur")],
        "k int, seq long, accion string, t string",
    )
    latest = fulltext.latest_changes(changes, "k", "seq", ["accion", "t"])
    updated = fulltext.apply_changes(index, latest, "k", ["t"])
    assert keys(fulltext.matching_keys(updated, "k", "central")) == [2, 4, 9]
    rebuilt = fulltext.build_index(fulltext.apply_to_rows(df, latest, "k", ["t"]), "k", ["t"])
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_add_and_drop_column(spark):
    df = spark.createDataFrame([(1, "uno dos", "tres")], "k int, x string, y string")
    index = fulltext.build_index(df, "k", ["x"])
    both = fulltext.add_column(index, df, "k", "y")
    assert sorted(r["columna"] for r in both.collect()) == ["x", "x", "y"]
    assert sorted(r["termino"] for r in fulltext.drop_column(both, "y").collect()) == ["dos", "uno"]


def test_term_frequencies(spark):
    df = spark.createDataFrame([(1, "a a b"), (2, "a")], "k int, t string")
    freq = {r["termino"]: (r["documentos"], r["apariciones"]) for r in fulltext.term_frequencies(fulltext.build_index(df, "k", ["t"]), "k").collect()}
    assert freq == {"a": (2, 3), "b": (1, 1)}


def test_search_opens_only_files_with_its_terms(spark, scratch):
    data = [(i, f"comun w{i:03d} fin") for i in range(400)]
    df = spark.createDataFrame(data, "k int, t string")
    written = fulltext.write_index(fulltext.build_index(df, "k", ["t"]), f"{scratch}/index", "k")
    assert written.count() == 1200
    for text, found in (("w123", [123]), ("comun w007", [7]), ("w007 comun", []), ("comun", list(range(400))), ("nada", []), ("zz", []), ("", [])):
        index = fulltext.open_index(spark, f"{scratch}/index", query_tokens(text))
        assert keys(fulltext.contains(df, index, "k", text)) == found
    files = lambda text: len(fulltext.open_index(spark, f"{scratch}/index", query_tokens(text)).inputFiles())
    assert files("w123") == 1 and 1 < files("comun") < len(written.inputFiles())  # a common term is spread


def test_catalogue_of_an_index_sorts_terms_not_postings(spark, scratch, monkeypatch):
    """All postings pass the catalogue's plan, but they are counted by term before anything is sorted."""
    plans, ranges = [], fulltext.term_ranges
    monkeypatch.setattr(fulltext, "term_ranges", lambda df: plans.append(ranges(df)) or plans[-1])
    df = spark.createDataFrame([(i, "uno dos tres") for i in range(50)], "k int, t string")
    fulltext.write_index(fulltext.build_index(df, "k", ["t"]), f"{scratch}/index", "k")
    assert sum(r["postings"] for r in spark.read.parquet(f"{scratch}/index/files").collect()) == 150
    steps = plans[0]._jdf.queryExecution().executedPlan().toString().splitlines()
    first = next(step for step in reversed(steps) if "Aggregate" in step or "Sort" in step)
    assert "HashAggregate" in first and "termino" in first


def test_lasting_customer_index(spark, sf0001, monkeypatch):
    first = {r["id_cliente"] for r in search.search_word(spark, sf0001).collect()}
    monkeypatch.setattr(fulltext, "build_index", None)  # the second search builds nothing
    assert {r["id_cliente"] for r in search.search_word(spark, sf0001).collect()} == first


def test_fragment_search_compares_only_rows_with_its_trigrams(spark, sf0001):
    clientes = search._clientes(spark, sf0001)
    some = clientes.where("length(indice_busqueda) > 30").first()["indice_busqueda"]
    for fragment in (some[5:14], some[3:8].upper() + "%" + some[12:20], some[2:7] + "_" + some[8:12], "[a-e]" + some[9:14], some[4:6], "zzqzz", "%", ""):
        want = keys(listing.search(clientes, "indice_busqueda", fragment), "id_cliente")
        assert keys(search.find_fragment(spark, sf0001, fragment), "id_cliente") == want
    assert like_trigrams("AbC%de_fghi[x-z]j") == ["abc", "fgh", "ghi"]
