"""Snapshot jobs over the eleven tables of the ordering system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordenia.sources import dump, snapshot
from ordenia.sources.tables import SCHEMAS, read_tables
from ordenia.storage import new_run_dir


def snapshot_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every table (rows, columns, types) as one set under a new folder."""
    tables = read_tables(spark, sf_dir)
    return snapshot.export_snapshot(tables, f"{new_run_dir(spark, 'snapshot_export')}/export")


def snapshot_sql_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all tables as a replayable SQL script (definitions and inserts)."""
    tables = read_tables(spark, sf_dir)
    return snapshot.write_sql_script(tables, f"{new_run_dir(spark, 'snapshot_sql_script')}/script")


def snapshot_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export, restore into a fresh location, and compare with the source tables."""
    tables = read_tables(spark, sf_dir)
    run = new_run_dir(spark, "snapshot_restore")
    snapshot.export_snapshot(tables, f"{run}/export")
    return snapshot.restore_snapshot(spark, f"{run}/export", f"{run}/restored", sources=tables)


#: Bytes of an INSERT statement that servers accept by default.
STATEMENT_BYTES = 1_048_576


def content_report(tables: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """Per table: its rows, null values and characters of text, and whether it equals its source."""
    rows = []
    for name, df in tables.items():
        nulls = [F.count("*") - F.count(F.col(f"`{c}`")) for c in df.columns]
        lengths = [F.coalesce(F.sum(F.length(f"`{f.name}`")), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        counts = df.agg(F.count("*"), sum(nulls), sum(lengths, F.lit(0)).cast("long")).first()
        typed = [[(f.name, f.dataType) for f in d.schema.fields] for d in (df, sources[name])]
        rows.append((name, *counts, typed[0] == typed[1] and snapshot.same_rows(df, sources[name])))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "tabla string, filas bigint, nulos bigint, caracteres bigint, iguales boolean")


def sql_dump_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all tables as an SQL script, load them from its text alone, and compare them with the source tables."""
    tables = read_tables(spark, sf_dir)
    run = new_run_dir(spark, "sql_dump_load")
    snapshot.write_sql_script(tables, f"{run}/script", STATEMENT_BYTES)
    return content_report(dump.load_script(spark, f"{run}/script", list(tables), f"{run}/loaded"), tables)


def _contents_sql(table: str, schema: T.StructType) -> str:
    nulls = " + ".join(f"count(*) - count({f.name})" for f in schema.fields)
    lengths = " + ".join(["0", *(f"coalesce(sum(length({f.name})), 0)" for f in schema.fields if isinstance(f.dataType, T.StringType))])
    return f"SELECT '{table}' AS tabla, count(*) AS filas, {nulls} AS nulos, {lengths} AS caracteres, TRUE AS iguales FROM {table}"


def _per_table_sql(value: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS tabla, CAST(COUNT(*) AS BIGINT) AS {value}{extra.format(n=len(s.fields))} FROM {t}"
        for t, s in SCHEMAS.items()
    )


# Reference SQL (DuckDB): what each snapshot job reports per table.
EXPORTED_TABLE_COUNTS_SQL = _per_table_sql("filas", ", CAST({n} AS INTEGER) AS columnas")
SCRIPT_STATEMENT_COUNTS_SQL = _per_table_sql("sentencias")
RESTORED_TABLE_CHECK_SQL = _per_table_sql("filas", ", TRUE AS iguales")
LOADED_TABLE_CONTENTS_SQL = " UNION ALL ".join(_contents_sql(t, s) for t, s in SCHEMAS.items())
