"""Customer history, duplicate merge and name lookup; all records here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import as_multiset, duck
from ordenia.operators import fulltext
from ordenia.plans import customers
from ordenia.sources.payloads import STAGED_COLUMNS
from ordenia.sources.tables import SCHEMAS

CASES = [
    (customers.customer_version_history, customers.CUSTOMER_VERSIONS_SQL),
    (customers.customer_duplicate_merge, customers.MERGED_CUSTOMERS_SQL),
    (customers.new_customer_lookup, customers.NEW_CUSTOMER_MATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    res = duck(sf001).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    rows = df.collect()
    assert rows and as_multiset(rows) == as_multiset(res.fetchall())


def rows_of(spark, table, rows):
    """Rows given by some of their columns; the others are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def staged(spark, rows):
    """Staged records from (batch, position, arrival, cardcode, company, cardname)."""
    types = ", ".join(f"{c} {'int' if c in ('id_empresa', 'priceList', 'sellerId') else 'string'}" for c in STAGED_COLUMNS)
    made = [
        (batch, at, when, *({"cardcode": code, "id_empresa": company, "cardname": name}.get(c) for c in STAGED_COLUMNS))
        for batch, at, when, code, company, name in rows
    ]
    return spark.createDataFrame(made, f"id_lote bigint, posicion int, recibido timestamp_ntz, {types}")


def test_versions_are_runs_of_equal_values(spark):
    nine, ten, noon = (dt.datetime(2025, 1, 1, h, 5) for h in (9, 10, 12))
    history = customers.version_history(staged(spark, [
        (1, 0, nine, "C1", 1, "Uno"), (1, 1, nine, "c1 ", 1, "Uno"), (2, 0, ten, "C1", 1, "Uno"),
        (2, 1, ten, "C1", 1, None), (3, 0, noon, "C1", 1, None), (3, 1, noon, "C1", 1, "Uno"),
        (3, 2, noon, "C1", 2, "Dos"), (3, 3, noon, None, 1, "Nadie"),
    ]))
    got = sorted(tuple(r[c] for c in ("cardcode", "id_empresa", "version", "cardname", "desde", "hasta", "registros")) for r in history.collect())
    assert got == [
        ("c1", 1, 1, "Uno", nine, ten, 3), ("c1", 1, 2, None, ten, noon, 2), ("c1", 1, 3, "Uno", noon, None, 1),
        ("c1", 2, 1, "Dos", noon, None, 1),
    ]


def test_duplicates_move_to_the_smallest_id_once(spark, scratch):
    tables = {
        "clientes": rows_of(spark, "clientes", [
            {"id_cliente": 5, "cardcode": "A", "id_empresa": 1}, {"id_cliente": 3, "cardcode": "a ", "id_empresa": 1},
            {"id_cliente": 9, "cardcode": "A", "id_empresa": 1}, {"id_cliente": 4, "cardcode": "A", "id_empresa": 2},
        ]),
        "pedidos": rows_of(spark, "pedidos", [{"id_pedido": 1, "id_cliente": 5}, {"id_pedido": 2, "id_cliente": 3}, {"id_pedido": 3, "id_cliente": 77}]),
        "clientes_direcciones": rows_of(spark, "clientes_direcciones", [{"id_direccion": 1, "id_cliente": 9}]),
        "usuarios": rows_of(spark, "usuarios", [{"id_usuario": 1, "id_cliente": None}, {"id_usuario": 2, "id_cliente": 4}]),
    }
    merged, report = customers.merge_duplicates(tables, f"{scratch}/once")
    assert sorted(map(tuple, report.collect())) == [(3, [5, 9], 2, 1, 0), (4, [], 0, 0, 1)]
    assert sorted(r["id_cliente"] for r in merged["pedidos"].collect()) == [3, 3, 77]
    assert merged["usuarios"].count() == 2
    again, _ = customers.merge_duplicates(merged, f"{scratch}/twice")
    for name, table in merged.items():
        assert as_multiset(again[name].collect()) == as_multiset(table.collect())


def test_new_names_match_whole_words_in_order(spark, scratch):
    known = rows_of(spark, "clientes", [
        {"id_cliente": 1, "cardcode": "A", "id_empresa": 1, "cardname": "La Casa de la Llave, SA"},
        {"id_cliente": 2, "cardcode": "B", "id_empresa": 2, "cardname": "CASA DE LA LLAVE"},
        {"id_cliente": 3, "cardcode": "C", "id_empresa": 1, "cardname": "Llave de la Casa"},
    ])
    now = dt.datetime(2025, 1, 1)
    names = {"N1": "casa de la llave", "N2": "la", "N3": "llaves", "N4": None, "N5": "--", "N6": "de la casa", "a ": "La"}
    latest = staged(spark, [(1, i, now, code, 1, name) for i, (code, name) in enumerate(names.items())])
    got = {r["cardcode"]: (r["coincidencias"], r["min_id_cliente"]) for r in customers.look_up_new(known, latest, scratch).collect()}
    assert got == {"N1": (2, 1), "N2": (3, 1), "N3": (0, None), "N4": (0, None), "N5": (0, None), "N6": (1, 3)}


def test_phrase_with_a_repeated_word(spark):
    texts = spark.createDataFrame([(1, "la la casa"), (2, "la casa la"), (3, "casa")], "k int, t string")
    index = fulltext.build_index(texts, "k", ["t"])
    assert [r["k"] for r in fulltext.matching_keys(index, "k", "la la").collect()] == [1]
