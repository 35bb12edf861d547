"""The order listing on a hand-built set of orders, deliveries and dimensions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordenia.operators.listing import page_keys
from ordenia.sources.tables import SCHEMAS

NOW = dt.datetime(2024, 3, 5, 17, 0)  # 12:00 local on 2024-03-05


@pytest.fixture(scope="module")
def tables(spark):
    def t(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    d = dt.datetime
    orders = [
        (1, 1, 1, 1, 1, 1, d(2024, 3, 1), "OC-1"),
        (2, 1, 1, 1, 1, 1, d(2024, 3, 1), "OC-2"),
        (3, 1, 1, 1, 1, 1, d(2024, 3, 5, 9, 0), "OC-3"),
        (4, 1, 1, 1, 1, 1, d(2024, 3, 1), "OC-4"),
        (5, 1, 1, 1, 1, 1, d(2024, 3, 1), "OC-5"),
        (6, 1, 1, 1, 1, 1, d(2024, 3, 1), "OC-6"),
        (10, 1, 1, 1, 1, None, d(2024, 2, 29), "OC-10"),
    ]
    plans = [
        (101, 1, 1, d(2024, 3, 2)), (102, 1, 2, d(2024, 3, 2)), (103, 1, 3, d(2024, 3, 2)),
        (201, 2, 2, d(2024, 3, 2)),
        (301, 3, 2, d(2024, 3, 6)),
        (401, 4, 3, d(2024, 3, 2)),
        (601, 6, None, d(2024, 3, 2)),
        (1001, 10, 1, d(2024, 3, 1)),
    ]
    return {
        "pedidos": t("pedidos", orders),
        "plan_entregas": t("plan_entregas", plans),
        "clientes_direcciones": t("clientes_direcciones", [(1, 1, "Calle Uno 5", None)]),
        "clientes": t("clientes", [(1, "C1", 1, "Cliente", None, None, None, None, None, "MX", 1, 1, None)]),
        "usuarios": t("usuarios", [(1, "u1", "Ana", "x", d(2024, 1, 1), 1, 1, 1, 1, 1)]),
        "almacen": t("almacen", [(1, "W1", 1, None)]),
        "empresas": t("empresas", [(1, "MX", "Empresa", d(2020, 1, 1))]),
    }


def ids(df):
    return [int(r["id"].split("?")[0]) for r in df.collect()]


def test_deep_page_sorts_one_range(spark):
    rows = [(i * 7919 % 1000, f"# {i % 50}", None if i % 90 == 0 else i % 13) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, label string, n int")
    order = [F.col("n").desc(), F.col("id").asc()]
    whole = [r["id"] for r in df.orderBy(*order).collect()]
    for page in (1, 2, 37, 62, 63, 64, 500):
        want = whole[(page - 1) * 16 : page * 16]
        assert page_keys(df, "id", order, page, 16) == (want, 1000)
        assert page_keys(df, "id", order, page, 16, gathered=0) == (want, 1000)
    assert page_keys(df.limit(0), "id", order, 1, 16, gathered=0) == page_keys(df.limit(0), "id", order, 1, 16) == ([], 0)
