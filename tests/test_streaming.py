"""Streaming upkeep: micro-batch boundaries and restarts do not change results."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from ordenia.operators import fulltext
from ordenia.sources.tables import SCHEMAS
from ordenia.streaming import jobs
from ordenia.streaming.upkeep import VersionedTable, table_stream


def write_files(df, folder, name, parts):
    for i, p in enumerate(parts):
        df.where(p).coalesce(1).write.parquet(f"{folder}/tmp-{name}-{i}")
        src = f"{folder}/tmp-{name}-{i}"
        import glob
        import shutil

        f = glob.glob(f"{src}/part-*.parquet")[0]
        shutil.copy(f, f"{folder}/{name}-{i:03d}.parquet")


def test_delivery_counts_stream_survives_restart(spark, scratch):
    d = dt.datetime(2025, 1, 1)
    rows = [(i, i % 7, [1, 2, 3, None][i % 4], d) for i in range(200)] + [(None, 3, 1, d), (5, 5, 1, d), (5, 5, 1, d)]
    df = spark.createDataFrame(rows, SCHEMAS["plan_entregas"])
    src = f"{scratch}/in"
    write_files(df, src, "plan_entregas", [F.col("id_pedido") < 3, F.col("id_pedido") >= 3])
    out = f"{scratch}/out"
    first = jobs.track_delivery_counts(spark, table_stream(spark, src, "plan_entregas", max_files=1), out)
    again = jobs.track_delivery_counts(spark, table_stream(spark, src, "plan_entregas", max_files=1), out)
    expected = (
        df.where(F.col("id_estado").isNotNull() & (F.col("id_estado") != 3))
        .groupBy("id_pedido").agg(F.count("id_plan_entrega").alias("n_entregas"))
    )
    want = collections.Counter(map(tuple, expected.collect()))
    assert collections.Counter(map(tuple, first.collect())) == want
    assert collections.Counter(map(tuple, again.collect())) == want


def test_index_stream_equals_batch_apply_with_late_and_repeated_changes(spark, scratch):
    d = dt.datetime(2025, 7, 1)
    clientes = spark.createDataFrame(
        [(1, "C1", 1, "Uno Norte", None, "alfa", None, None, None, None, None, None, "central norte"),
         (2, "C2", 1, "Dos", None, None, None, None, None, None, None, None, "sur")],
        SCHEMAS["clientes"],
    )
    changes = spark.createDataFrame(
        [(1, 3, "UPDATE", "Uno", None, "nuevo texto", d), (1, 2, "UPDATE", "viejo", None, "tarde", d),
         (2, 1, "DELETE", None, None, None, d), (9, 1, "INSERT", "Nueve", "beta", "central", d),
         (9, 1, "INSERT", "Nueve", "beta", "central", d)],
        SCHEMAS["indice_cambios"],
    )
    src = f"{scratch}/in"
    write_files(changes, src, "indice_cambios", [F.col("seq") == 3, F.col("seq") < 3])
    got = jobs.track_index_changes(spark, table_stream(spark, src, "indice_cambios", max_files=1), clientes, f"{scratch}/out")
    cols = ["cardname", "alias", "indice_busqueda"]
    latest = fulltext.latest_changes(changes, "id_cliente", "seq", ["accion", *cols])
    want = fulltext.apply_changes(fulltext.build_index(clientes, "id_cliente", cols), latest, "id_cliente", cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    from ordenia.sources.tables import read_table
    from ordenia.streaming.upkeep import table_stream

    table = read_table(spark, sf0001, "plan_entregas")
    table.repartition(3).write.parquet(f"{scratch}/plan_entregas.parquet")
    counts = {}
    for folder in (sf0001, scratch):
        query = table_stream(spark, folder, "plan_entregas").writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
        query.awaitTermination()
        counts[folder] = spark.table("landed").count()
    assert set(counts.values()) == {table.count()}


def test_a_batch_writes_only_its_own_rows(spark, scratch):
    """Changes of scattered keys are small layers, folded now and then; replays and restarts change nothing."""
    schema = "k long, v string"
    want = {k: [f"first {k}"] for k in [None, *range(100)]}
    open_table = lambda: VersionedTable(spark, f"{scratch}/table", spark.createDataFrame([], schema).schema, "k", most=3)
    open_table().initialise(spark.createDataFrame([(k, v) for k, vs in want.items() for v in vs], schema))
    written = []
    for batch in range(9):
        keys = [None, batch, 50 + batch, 1000 + batch] if batch % 2 else [batch, 7]
        rows = {k: [f"{batch}: {k}"] * (0 if k == 7 else 2) for k in keys}
        table = open_table()
        before = {layer["folder"] for layer in table.layers()}
        table.replace(spark.createDataFrame([(k,) for k in keys], "k long"), spark.createDataFrame([(k, v) for k, vs in rows.items() for v in vs], schema), batch)
        written.append(sum(layer["rows"] for layer in table.layers() if layer["folder"] not in before))
        want |= rows
        got = collections.Counter(map(tuple, open_table().current().collect()))
        assert got == collections.Counter((k, v) for k, vs in want.items() for v in vs)
    assert max(written) < 40 and table.committed(8) and len(table.layers()) <= 4
    table.replace(spark.createDataFrame([(k,) for k in range(80)], "k long"), spark.createDataFrame([], schema), 9)
    for batch in (10, 11, 12):
        table.replace(spark.createDataFrame([(5,)], "k long"), spark.createDataFrame([(5, "x")] * 30, schema), batch)
    assert collections.Counter(r["v"] for r in table.current().where("k < 80").collect()) == {"x": 30}
