"""Snapshot export, restore and SQL script, checked by exact round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pytest

from ordenia.sources import snapshot


def sample(spark):
    # Made-up rows with awkward text: quotes, backslashes, line breaks, NUL, Unicode.
    rows = [
        (1, "O'Brien \\ C:\\tmp", dt.datetime(2025, 6, 30, 12, 0, 0, 123456), 7),
        (2, "línea 1\nlínea 2\r\n\tfin", None, None),
        (3, None, dt.datetime(2024, 1, 1), -1),
        (3, None, dt.datetime(2024, 1, 1), -1),
        (4, "nul\x00 and ctrl-z\x1a ñ 漢字 😀", dt.datetime(2023, 5, 5, 5, 5, 5), 0),
    ]
    return spark.createDataFrame(rows, "id bigint, texto string, cuando timestamp_ntz, n int")


def test_export_and_restore_round_trip(spark, scratch):
    df = sample(spark)
    tables = {"muestra": df, "otra": df.select("id")}
    manifest = {r["tabla"]: (r["filas"], r["columnas"]) for r in snapshot.export_snapshot(tables, f"{scratch}/exp").collect()}
    assert manifest == {"muestra": (5, 4), "otra": (5, 1)}
    checked = snapshot.restore_snapshot(spark, f"{scratch}/exp", f"{scratch}/res", sources=tables)
    assert {r["tabla"]: (r["filas"], r["iguales"]) for r in checked.collect()} == {"muestra": (5, True), "otra": (5, True)}


def test_incomplete_export_is_refused(spark, scratch):
    sample(spark).write.parquet(f"{scratch}/half/muestra")
    with pytest.raises(snapshot.SnapshotError):
        snapshot.restore_snapshot(spark, f"{scratch}/half", f"{scratch}/res")


def test_same_rows_sees_a_missing_repeat(spark):
    df = sample(spark)
    assert snapshot.same_rows(df, df)
    assert not snapshot.same_rows(df, df.dropDuplicates())


def test_digest_tells_tables_apart_whatever_their_order(spark, scratch):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("b", "c"), ("b", "c")], "x string, y string")
    same = snapshot.table_digest(df.repartition(7, "y"))
    assert snapshot.table_digest(df) == same and same.startswith("4 ")
    others = [[("a", None), ("a", None), ("b", "c"), ("b", "c")], [(None, "a"), ("a", None), ("b", "c"), ("c", "b")], [(None, "a"), ("a", None), ("b", "c"), ("", "bc")]]
    assert all(snapshot.table_digest(spark.createDataFrame(rows, df.schema)) != same for rows in others)
    snapshot.export_snapshot({"t": df}, f"{scratch}/exp")
    df.limit(1).write.mode("append").parquet(f"{scratch}/exp/t")
    with pytest.raises(snapshot.SnapshotError):
        snapshot.restore_snapshot(spark, f"{scratch}/exp", f"{scratch}/res")


def test_packed_statements_hold_all_rows_and_stay_small(spark):
    df = spark.createDataFrame([(i, "ñ'" * (i % 40)) for i in range(500)] + [(1000, "x" * 900)], "id long, t string").coalesce(2)
    single = [r["value"] for r in snapshot.to_insert_statements(df, "t").collect()]
    packed = [r["value"] for r in snapshot.to_insert_statements(df, "t", 600).collect()]
    head = "INSERT INTO `t` (`id`, `t`) VALUES "
    assert len(single) == 501 and len(packed) < 150 and all(p.startswith(head) and p.endswith(");") for p in packed)
    assert [len(p.encode()) > 600 for p in packed].count(True) == 1  # the row that is longer by itself
    assert sorted("), (".join(x[len(head) + 1 : -2] for x in packed).split("), (")) == sorted(x[len(head) + 1 : -2] for x in single)


_LITERAL = re.compile(r"NULL|-?\d+|'((?:[^'\\]|\\.)*)'")
_UNESCAPE = {"\\\\": "\\", "\\'": "'", "\\n": "\n", "\\r": "\r", "\\0": "\x00", "\\Z": "\x1a"}


def parse_values(line: str) -> list:
    """Read back one INSERT line written by the script (test helper)."""
    body = line[line.index("VALUES (") + 8 : -2]
    out = []
    for m in _LITERAL.finditer(body):
        tok = m.group(0)
        if tok == "NULL":
            out.append(None)
        elif tok.startswith("'"):
            out.append(re.sub(r"\\.", lambda e: _UNESCAPE[e.group(0)], m.group(1)))
        else:
            out.append(int(tok))
    return out


def test_sql_script_replays_exact_values(spark, scratch):
    df = sample(spark)
    counts = snapshot.write_sql_script({"muestra": df}, f"{scratch}/sql")
    assert [tuple(r) for r in counts.collect()] == [("muestra", 5)]
    lines = []
    for f in sorted(glob.glob(f"{scratch}/sql/muestra/rows/part-*")):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().split("\n")
    lines = [x for x in lines if x]
    assert len(lines) == 5 and all(x.startswith("INSERT INTO `muestra`") for x in lines)
    got = sorted((tuple(parse_values(x)) for x in lines), key=str)
    expected = []
    for r in df.collect():
        when = r["cuando"].strftime("%Y-%m-%d %H:%M:%S.%f") if r["cuando"] else None
        expected.append((r["id"], r["texto"], when, r["n"]))
    assert got == sorted(expected, key=str)
    ddl = open(glob.glob(f"{scratch}/sql/muestra/schema.sql/part-*")[0], encoding="utf-8").read()
    assert ddl.startswith("CREATE TABLE `muestra`") and "`cuando` DATETIME(6)" in ddl
    assert os.path.exists(f"{scratch}/sql/muestra/rows/_SUCCESS")
