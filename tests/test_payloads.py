"""Shredding of client-sync batches. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ordenia.sources import payloads as pl
from ordenia.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 7, 1, 8, 0)


def batches(spark, items):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), "test", d) for i, d in items], SCHEMAS["sync_payloads"])


def test_text_around_the_array_is_malformed(spark):
    row = '{"cardcode": "C1"}'
    data = [f"[{row}]}}", f"[{row}]}} junk", f'[{row}]}},{{"d":[]', f"[{row}]]", f"[{row}] []", f"[{row}],[{row}]", f'[{row}], "e": 1', f" [{row}] \n"]
    parsed = pl.parse_batches(batches(spark, list(enumerate(data))))
    assert {r["id_lote"] for r in parsed.where("valido").collect()} == {len(data) - 1}


def test_shred_types_widths_and_validity(spark):
    long_zip = "1" * 20
    data = [
        (1, '[{"cardcode": "C1", "companyId": "7", "sellerId": 3, "zipcode": "%s", "Cardname": "ignored"}]' % long_zip),
        (2, '[{"cardcode": "C2", "companyId": 7.5}]'),
        (3, '{"cardcode": "C3"}'),
        (4, '[{"cardcode": "C4"'),
        (5, None),
        (6, "[]"),
        (7, '[{"cardcode": "C7", "city": {"x": 1}}, null]'),
    ]
    parsed = pl.parse_batches(batches(spark, data).unionByName(batches(spark, data[:1])))
    valid = {r["id_lote"]: r["valido"] for r in parsed.collect()}
    assert valid == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True, 7: True}
    rows = {(r["id_lote"], r["posicion"]): r for r in pl.shred(parsed).collect()}
    assert set(rows) == {(1, 0), (7, 0), (7, 1)}
    r = rows[(1, 0)]
    assert (r["id_empresa"], r["sellerId"], r["codigo_postal"], r["cardname"]) == (7, 3, "1" * 15, None)
    assert rows[(7, 0)]["ciudad"] == '{"x":1}'
    assert rows[(7, 1)]["cardcode"] is None
    quarantined = sorted(r["id_lote"] for r in pl.quarantine(parsed).collect())
    assert quarantined == [2, 3, 4]
    widths = [(v["id_lote"], v["campo"], v["largo"], v["ancho"]) for v in pl.width_violations(parsed).collect()]
    assert widths == [(1, "codigo_postal", 20, 15)]


def test_batch_check_counts_repeats(spark):
    data = [
        (1, '[{"cardcode": "C1", "companyId": 1}, {"cardcode": "c1 ", "companyId": "1"}, {"cardcode": "C1", "companyId": 2}, {"cardcode": null, "companyId": 1}]'),
        (2, None),
        (3, "[1, 2]"),
    ]
    got = {r["id_lote"]: (r["valido"], r["registros"], r["repetidos"], r["sin_clave"]) for r in pl.batch_check(pl.parse_batches(batches(spark, data))).collect()}
    assert got == {1: (True, 4, 1, 1), 2: (True, 0, 0, 0), 3: (False, None, None, None)}


def test_key_profile(spark):
    data = [(1, '[{"cardcode": "C1", "e_mail": "x"}, {"cardcode": "C2"}]'), (2, '[{"cardcode": "C3"}]')]
    got = {r["clave"]: (r["registros"], r["lotes"], r["esperado"]) for r in pl.key_profile(pl.parse_batches(batches(spark, data))).collect()}
    assert got == {"cardcode": (3, 2, True), "e_mail": (1, 1, False)}


def test_latest_record_per_key(spark):
    data = [
        (1, '[{"cardcode": "C1", "companyId": 1, "name": "old"}, {"cardcode": "C1", "companyId": 1, "name": "mid"}]'),
        (2, '[{"cardcode": "c1 ", "companyId": 1, "name": "new"}, {"cardcode": null, "companyId": 1}]'),
    ]
    staged = pl.shred(pl.parse_batches(batches(spark, data)), keep_received=True)
    got = [(r["cardcode"], r["nombre"]) for r in pl.latest_records(staged).collect()]
    assert got == [("c1 ", "new")]


def test_malformed_batches_are_not_valid(spark):
    """Text after the array, a second array and single quotes; all made up for the test."""
    texts = ['[{"a":"1"}]', '[{"a":"1"}] junk', '[{"a":"1"}][{"a":"2"}]', "[{'a':'1'}]", '[{"a":"1"}], "x":1', "[]", '{"a":"1"}']
    rows = [(i, None, "x", t) for i, t in enumerate(texts)]
    batches = spark.createDataFrame(rows, "id_lote long, recibido timestamp_ntz, origen string, data string")
    assert {r.id_lote for r in pl.parse_batches(batches).where("valido").collect()} == {0, 5}
