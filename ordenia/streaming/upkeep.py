"""Structured Streaming upkeep of a table: one committed version per micro-batch.

A streaming query (usually a stateful aggregate whose state store keeps the
latest value per key) feeds ``foreachBatch``. Each micro-batch adds the new
rows of its keys to the output table, in proportion to their number, and then
writes a commit record named by the batch id. A micro-batch replayed after a restart finds its commit record and is
skipped, so nothing is lost and nothing is applied twice; Spark's own checkpoint holds source offsets
and aggregation state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordenia.sources.tables import SCHEMAS
from ordenia.storage import is_folder, names_in, path_exists, read_marker, write_marker, write_version


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` that land in folder ``base``.

    A table stored as a folder ``<name>.parquet`` is watched itself. Otherwise
    files are picked by name (``<name>.parquet`` or ``<name>-*.parquet``), so a
    folder holding several tables can be watched for one of them.
    """
    own = f"{base.rstrip('/')}/{name}.parquet"
    if is_folder(spark, own):
        reader = spark.readStream.schema(SCHEMAS[name])
        return (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).parquet(own)
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(base)


class VersionedTable:
    """A table kept as layers: a base, and small changes on top of it that are merged when it is read.

    Each change holds the keys that it touches and all rows that they have from
    then on, so writing it takes no look at the table. A commit record for each
    version names the layers. When ``most`` changes have gathered, they are
    folded into one, and into the base once they have half as many rows: a row is
    written again only a few times, however many changes follow.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, most: int = 8):
        self.spark, self.root, self.schema, self.key, self.most = spark, root.rstrip("/"), schema, key, most

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/commits/{batch_id + 1:012d}.json"

    def layers(self) -> list[dict]:
        """Folder and number of rows of each layer in the latest version, the base first."""
        names = [n for n in names_in(self.spark, f"{self.root}/commits") if n.endswith(".json")]
        if not names:
            raise RuntimeError(f"{self.root} has no committed version")
        return json.loads(read_marker(self.spark, f"{self.root}/commits/{names[-1]}"))["layers"]

    def initialise(self, initial: DataFrame) -> None:
        """Write version zero once (commit record 0); later calls do nothing."""
        if not self.committed(-1):
            self._commit([self._write(initial, None)], -1)

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._commit_path(batch_id))

    def current(self) -> DataFrame:
        """The latest committed version."""
        base, *changes = self.layers()
        rows = self._rows(base)
        if not changes:
            return rows
        keys, changed = self._merged(changes)
        return self._without(rows, keys).unionByName(changed)

    def replace(self, keys: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Give ``keys`` (one column) exactly ``rows``, as the version of ``batch_id``."""
        base, *changes = [*self.layers(), self._write(rows, keys.distinct())]
        if len(changes) > self.most:
            keys, changed = self._merged(changes)
            if sum(c["rows"] for c in changes) * 2 >= base["rows"]:
                base, changes = self._write(self._without(self._rows(base), keys).unionByName(changed), None), []
            else:
                changes = [self._write(changed, keys)]
        self._commit([base, *changes], batch_id)

    def _rows(self, layer: dict) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{layer['folder']}/rows")

    def _without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        keys = keys.select(F.col(self.key).alias("_changed"))
        return rows.join(keys, F.col(self.key).eqNullSafe(F.col("_changed")), "left_anti")

    def _merged(self, changes: list[dict]) -> tuple[DataFrame, DataFrame]:
        """Keys that any of the changes touch, and their rows in the last one that does."""
        touched = [self.spark.read.parquet(f"{c['folder']}/keys").withColumn("_layer", F.lit(i)) for i, c in enumerate(changes)]
        last = reduce(DataFrame.unionByName, touched).groupBy(self.key).agg(F.max("_layer").alias("_last")).withColumnRenamed(self.key, "_changed")
        rows = reduce(DataFrame.unionByName, [self._rows(c).withColumn("_layer", F.lit(i)) for i, c in enumerate(changes)])
        kept = rows.join(last, F.col(self.key).eqNullSafe(F.col("_changed")) & (F.col("_layer") == F.col("_last")), "left_semi")
        return last.select(F.col("_changed").alias(self.key)), kept.drop("_layer")

    def _write(self, rows: DataFrame, keys: DataFrame | None) -> dict:
        folder = f"{self.root}/layers/{uuid.uuid4().hex}"
        if keys is not None:
            keys.write.parquet(f"{folder}/keys")
        rows.select(*self.schema.names).write.parquet(f"{folder}/rows")
        return {"folder": folder, "rows": self.spark.read.parquet(f"{folder}/rows").count()}

    def _commit(self, layers: list[dict], batch_id: int) -> None:
        write_marker(self.spark, self._commit_path(batch_id), json.dumps({"batch": batch_id, "layers": layers}))


def run_upkeep(
    updates: DataFrame,
    table: VersionedTable,
    rows_of: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    output_mode: str = "update",
    once: bool = True,
):
    """Start the streaming query that keeps ``table`` current.

    ``rows_of(batch)`` gives all rows that the keys of a batch have from then on;
    a key without any is deleted. With
    ``once`` the query processes what is available and stops (use it for
    scheduled runs and tests); otherwise it keeps running.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        rows = write_version(batch, f"{table.root}/batches/{batch_id}-{uuid.uuid4().hex[:12]}")
        table.replace(rows.select(table.key), rows_of(rows), batch_id)

    writer = updates.writeStream.outputMode(output_mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
