"""Streaming jobs: index upkeep, order extract upkeep, delivery counts, client sync.

Each reads a table's files as a stream and keeps an output table current
with ``run_upkeep``. The registered forms process what is available and
stop; the library forms take explicit output and checkpoint folders, so
calling them again with the same folders resumes where the last run ended.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.operators import fulltext
from ordenia.plans import orders as order_jobs
from ordenia.plans.clients import SYNC_CLOCK_UTC, apply_batches
from ordenia.plans.search import CHANGE_COLUMNS, INDEXED_COLUMNS, KEY
from ordenia.sources.tables import SCHEMAS, read_table
from ordenia.storage import names_in, new_run_dir, path_exists, read_marker, write_marker
from ordenia.streaming.upkeep import VersionedTable, run_upkeep, table_stream


def track_index_changes(
    spark: SparkSession, changes: DataFrame, initial_rows: DataFrame, out_dir: str, once: bool = True
) -> DataFrame:
    """Keep the customer index current from a stream of tracked changes.

    The stream's state store keeps the latest change per customer (largest
    seq, deletes included), so a change arriving after a later one has no
    effect and copies change nothing. Returns the current index.
    """
    initial = fulltext.build_index(initial_rows, KEY, INDEXED_COLUMNS)
    table = VersionedTable(spark, f"{out_dir}/index", initial.schema, KEY)
    table.initialise(initial)
    packed = F.struct(F.col("seq"), *[F.col(c) for c in CHANGE_COLUMNS])
    latest = changes.groupBy(KEY).agg(F.max_by(packed, F.col("seq")).alias("_c")).select(KEY, "_c.*")

    def postings(batch: DataFrame) -> DataFrame:
        return fulltext.build_index(batch.where("accion != 'DELETE'"), KEY, INDEXED_COLUMNS)

    run_upkeep(latest.where(F.col(KEY).isNotNull()), table, postings, f"{out_dir}/checkpoint", once=once)
    return table.current()


def search_index_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer index after streaming every tracked change."""
    changes = table_stream(spark, sf_dir, "indice_cambios")
    return track_index_changes(spark, changes, read_table(spark, sf_dir, "clientes"), new_run_dir(spark, "search_index_stream"))


def track_order_extract(spark: SparkSession, extract: DataFrame, pedidos: DataFrame, out_dir: str, once: bool = True) -> DataFrame:
    """Keep orders current from a stream of extract rows; latest extraction wins.

    Rows with a NULL id are skipped and nothing is deleted. The state store
    keeps, per order, the row with the latest ``extraido`` seen so far.
    """
    cols = order_jobs.ORDER_COLUMNS
    table = VersionedTable(spark, f"{out_dir}/pedidos", SCHEMAS["pedidos"], "id_pedido")
    table.initialise(pedidos)
    packed = F.struct(*[F.col(c) for c in cols if c != "id_pedido"], F.col("extraido"))
    latest = (
        extract.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(F.max_by(packed, F.col("extraido")).alias("_r"))
        .select("id_pedido", "_r.*")
    )

    run_upkeep(latest, table, lambda batch: batch.select(*cols), f"{out_dir}/checkpoint", once=once)
    return table.current()


def order_extract_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders after streaming the whole ERP extract."""
    extract = table_stream(spark, sf_dir, "pedidos_sap")
    return track_order_extract(spark, extract, read_table(spark, sf_dir, "pedidos"), new_run_dir(spark, "order_extract_stream"))


def track_delivery_counts(spark: SparkSession, deliveries: DataFrame, out_dir: str, once: bool = True) -> DataFrame:
    """Keep per-order counts of non-cancelled deliveries current from appended rows.

    The count per order lives in the checkpointed state store, so replays
    and restarts neither lose nor double-count rows.
    """
    schema = "id_pedido bigint, n_entregas bigint"
    empty = spark.createDataFrame([], schema)
    table = VersionedTable(spark, f"{out_dir}/conteos", empty.schema, "id_pedido")
    table.initialise(empty)
    visible = deliveries.where(F.col("id_estado").isNotNull() & (F.col("id_estado") != F.lit(order_jobs.CANCELLED)))
    counts = visible.groupBy("id_pedido").agg(F.count("id_plan_entrega").cast("bigint").alias("n_entregas"))

    run_upkeep(counts, table, lambda batch: batch, f"{out_dir}/checkpoint", once=once)
    return table.current()


def order_delivery_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-order delivery counts after streaming all planned deliveries."""
    deliveries = table_stream(spark, sf_dir, "plan_entregas")
    return track_delivery_counts(spark, deliveries, new_run_dir(spark, "order_delivery_counts_stream"))


SYNC_TABLES = ["clientes", "usuarios", "usuarios_almacen"]


def track_client_sync(
    spark: SparkSession,
    payloads: DataFrame,
    tables: dict[str, DataFrame],
    out_dir: str,
    now_utc: _dt.datetime | None = None,
    once: bool = True,
) -> DataFrame:
    """Apply client-sync batches as they arrive, each all or nothing.

    Each micro-batch runs ``apply_batches`` on the tables the previous one
    committed; batch ids seen before (copies sent again) are skipped. A
    micro-batch interrupted half-way resumes from its own ledger. Returns one
    status row per batch processed so far.
    """
    status_schema = "id_lote bigint, estado string, registros bigint"

    def commit_path(batch_id: int) -> str:
        return f"{out_dir}/commits/{batch_id + 1:012d}.json"

    def latest_commit() -> dict | None:
        path = f"{out_dir}/commits"
        names = names_in(spark, path)
        return json.loads(read_marker(spark, f"{path}/{names[-1]}")) if names else None

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, commit_path(batch_id)):
            return
        prev = latest_commit()
        if prev is None:
            current = dict(tables)
            seen = spark.createDataFrame([], status_schema)
        else:
            current = dict(tables)
            for n in SYNC_TABLES:
                current[n] = spark.read.schema(SCHEMAS[n]).parquet(prev[n])
            seen = spark.read.schema(status_schema).parquet(prev["estados"])
        fresh = batch.join(seen.select("id_lote"), "id_lote", "left_anti")
        work = f"{out_dir}/micro/{batch_id}"
        statuses = apply_batches(spark, current, fresh, work, now_utc=now_utc, error_log=f"{out_dir}/errores_web")
        final = read_marker(spark, f"{work}/final.ref").strip()
        estados = f"{work}/estados-{uuid.uuid4().hex[:12]}"
        seen.unionByName(statuses).write.parquet(estados)
        entry = {n: f"{final}/{n}" for n in SYNC_TABLES}
        entry["estados"] = estados
        write_marker(spark, commit_path(batch_id), json.dumps(entry))

    writer = payloads.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if not once:
        return spark.createDataFrame([], status_schema)
    query.awaitTermination()
    last = latest_commit()
    if last is None:
        return spark.createDataFrame([], status_schema)
    return spark.read.schema(status_schema).parquet(last["estados"])


def client_sync_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of every client-sync batch after streaming all payloads."""
    names = ["clientes", "usuarios", "usuarios_almacen", "almacen"]
    tables = {n: read_table(spark, sf_dir, n) for n in names}
    payloads = table_stream(spark, sf_dir, "sync_payloads")
    return track_client_sync(spark, payloads, tables, new_run_dir(spark, "client_sync_stream"), now_utc=SYNC_CLOCK_UTC)
