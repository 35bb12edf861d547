"""Customer records lost with failed client-sync batches, made ready to be sent again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.functions.expressions import norm_key, wall_clock
from ordenia.plans.clients import ORDER_OF_RECORDS, SYNC_CLOCK_UTC, failing_batches, sync_inputs
from ordenia.sources import payloads as pl
from ordenia.storage import cut_lineage, new_run_dir, write_version

#: Records in a batch that is sent again, about.
BATCH_RECORDS = 100


def lost_records(tables: dict[str, DataFrame], payloads: DataFrame) -> DataFrame:
    """The last record of each customer key, where it came with a batch that fails.

    Damaged batches are read as far as they go. A key that a later applied batch
    holds isn't lost. No table is changed.
    """
    parsed = cut_lineage(pl.parse_batches(payloads))
    usable = pl.salvage(parsed).where("cardcode is not null and id_empresa is not null")
    last = pl.latest_per_key(usable, [norm_key("cardcode"), F.col("id_empresa")], ORDER_OF_RECORDS, ["id_lote", "posicion", *pl.STAGED_COLUMNS])
    return last.join(failing_batches(tables, parsed), "id_lote", "left_semi")


def batches_of(records: DataFrame, first_id: int, received: _dt.datetime) -> DataFrame:
    """``records`` as client-sync batches, numbered from ``first_id``, whose data holds them under the keys that senders use."""
    parts = -(-records.count() // BATCH_RECORDS) or 1
    sent = F.to_json(F.struct(*[F.col(f.column).alias(f.path) for f in pl.STAGED_FIELDS]), {"ignoreNullFields": "false"})
    part = F.pmod(F.xxhash64("id_empresa", "cardcode"), F.lit(parts)).alias("parte")
    arrays = records.select(part, sent.alias("r")).groupBy("parte").agg(F.array_join(F.array_sort(F.collect_list("r")), ",").alias("r"))
    return arrays.select(
        (F.col("parte") + first_id).alias("id_lote"), wall_clock(received).alias("recibido"), F.lit("recovery").alias("origen"),
        F.concat(F.lit("["), "r", F.lit("]")).alias("data"),
    )


def client_sync_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records lost with failed batches; also written as new batches, which the client sync can read."""
    tables = sync_inputs(spark, sf_dir)
    run = new_run_dir(spark, "client_sync_recovery")
    lost = write_version(lost_records(tables, tables["sync_payloads"]), f"{run}/registros")
    last_id = tables["sync_payloads"].agg(F.coalesce(F.max("id_lote"), F.lit(0))).first()[0]
    write_version(batches_of(lost, last_id + 1, SYNC_CLOCK_UTC), f"{run}/sync_payloads")
    return lost
