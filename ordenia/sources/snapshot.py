"""Snapshots of a set of tables: Parquet export, SQL script, checked restore.

An export is one folder per table plus a manifest written last; an export
without a manifest is incomplete and is never restored. File listings of all
inputs are taken before anything is written, so every table is read from the
same state of immutable input files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordenia.storage import path_exists, read_marker, write_marker

MANIFEST = "_manifest.json"

# Tables are written and checked as concurrent Spark jobs, a few at a time.
PARALLEL_TABLES = 4


def _each(fn, items):
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        return list(pool.map(fn, items))


class SnapshotError(RuntimeError):
    """An export is incomplete or a restore does not match its export."""


def export_snapshot(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every table under ``path/<name>`` and a manifest; return the manifest rows.

    The manifest records each table's schema, row count and column count.
    Returns one row per table: tabla, filas, columnas.
    """
    if not tables:
        raise ValueError("nothing to export")
    spark = next(iter(tables.values())).sparkSession
    if path_exists(spark, path):
        raise SnapshotError(f"export location {path} already exists")
    def export(item):
        name, df = item
        df.write.parquet(f"{path}/{name}")
        written = spark.read.schema(df.schema).parquet(f"{path}/{name}")
        digest = table_digest(written)
        return {"tabla": name, "filas": int(digest.split()[0]), "columnas": len(df.columns), "schema": df.schema.json(), "digest": digest}

    entries = _each(export, list(tables.items()))
    write_marker(spark, f"{path}/{MANIFEST}", json.dumps(entries))
    return manifest_frame(spark, entries)


def manifest_frame(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Manifest entries as rows: tabla, filas, columnas."""
    rows = [(e["tabla"], int(e["filas"]), int(e["columnas"])) for e in entries]
    return spark.createDataFrame(rows, "tabla string, filas bigint, columnas int")


def read_manifest(spark: SparkSession, path: str) -> list[dict]:
    """The manifest of a complete export; SnapshotError if there is none."""
    text = read_marker(spark, f"{path}/{MANIFEST}")
    if text is None:
        raise SnapshotError(f"{path} is not a complete export (no manifest)")
    return json.loads(text)


def load_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of a complete export, each read with its recorded schema."""
    return {
        e["tabla"]: spark.read.schema(T.StructType.fromJson(json.loads(e["schema"]))).parquet(f"{path}/{e['tabla']}")
        for e in read_manifest(spark, path)
    }


def table_digest(df: DataFrame) -> str:
    """Number of rows and a digest of them that doesn't depend on their order; repeated rows count each time.

    Two hashes of every row, nulls marked, are summed in each task, so no row
    moves. Tables of equal digests differ with a chance of about 2 ** -128.
    """
    marked = [c for f in df.schema.fields for c in (F.col(f"`{f.name}`").isNull(), F.col(f"`{f.name}`"))]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")), F.lit(0)).cast("string") for seed in (1, 2)]
    return " ".join(str(v) for v in df.agg(F.count("*"), *sums).first())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames of one schema (NULLs equal to NULLs), by their digests."""
    return table_digest(a) == table_digest(b)


def restore_snapshot(spark: SparkSession, export_path: str, target_path: str, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Restore an export into ``target_path`` and check it.

    Each table is read with its recorded schema and written to the new
    location. Raises SnapshotError if the restored rows differ from those that
    the manifest sums up. With ``sources`` they are also compared with them.
    Returns one row per table: tabla, filas, iguales.
    """
    entries = read_manifest(spark, export_path)
    loaded = load_snapshot(spark, export_path)

    def restore(e):
        name = e["tabla"]
        loaded[name].write.parquet(f"{target_path}/{name}")
        restored = spark.read.schema(loaded[name].schema).parquet(f"{target_path}/{name}")
        digest = table_digest(restored)
        n = int(digest.split()[0])
        if digest != e["digest"]:
            raise SnapshotError(f"table {name}: the {n} restored rows are not the {e['filas']} exported ones")
        equal = True
        if sources is not None:
            src = sources[name]
            same_schema = [(f.name, f.dataType) for f in src.schema.fields] == [
                (f.name, f.dataType) for f in restored.schema.fields
            ]
            equal = same_schema and table_digest(src) == digest
        return (name, n, equal)

    out = _each(restore, entries)
    return spark.createDataFrame(out, "tabla string, filas bigint, iguales boolean")


# Characters escaped inside SQL text literals, backslash first, as MySQL
# reads them back: backslash, quote, newline, carriage return, NUL, Ctrl-Z.
_ESCAPES = (
    ("\\", "\\\\"),
    ("'", "\\'"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\x00", "\\0"),
    ("\x1a", "\\Z"),
)


def _literal(col: Column, dt: T.DataType) -> Column:
    """SQL literal text of a value; NULL as the keyword NULL."""
    if isinstance(dt, T.StringType):
        escaped = col
        for plain, code in _ESCAPES:
            escaped = F.replace(escaped, F.lit(plain), F.lit(code))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    elif isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        parts = F.split(col.cast("string"), r"\.")
        text = F.concat(F.lit("'"), parts[0], F.lit("."), F.rpad(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), 6, "0"), F.lit("'"))
    elif isinstance(dt, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(dt, T.BooleanType):
        text = F.when(col, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    else:
        text = col.cast("string")
    return F.when(col.isNull(), F.lit("NULL")).otherwise(text)


SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INT",
    "string": "LONGTEXT",
    "timestamp_ntz": "DATETIME(6)",
    "timestamp": "DATETIME(6)",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
}


def create_table_statement(name: str, schema: T.StructType) -> str:
    """``CREATE TABLE`` text for a schema (MySQL dialect)."""
    cols = ",\n".join(f"  `{f.name}` {SQL_TYPES.get(f.dataType.simpleString(), 'LONGTEXT')}" for f in schema.fields)
    return f"CREATE TABLE `{name}` (\n{cols}\n);"


def _pack(head: str, max_bytes: int):
    """Joins the rows of a task into statements of at most ``max_bytes``; a longer row is a statement alone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        line = lambda: pa.RecordBatch.from_pydict({"value": [head + ", ".join(held) + ";"]})
        for batch in batches:
            for values in batch.column(0).to_pylist():
                more = len(values.encode()) + 2
                if held and len(head.encode()) + size + more - 1 > max_bytes:
                    yield line()
                    held, size = [], 0
                held.append(values)
                size += more
        if held:
            yield line()

    return pack


def to_insert_statements(df: DataFrame, table: str, max_bytes: int = 0) -> DataFrame:
    """``INSERT`` statements, as a single text column ``value``: one per row, or as many rows as fit ``max_bytes``.

    Text literals escape backslashes, quotes, line breaks, NUL and Ctrl-Z the
    way MySQL reads them back, so each statement is one line and replays the
    exact value; timestamps keep microseconds.
    """
    names = ", ".join(f"`{c}`" for c in df.columns)
    values = F.concat(F.lit("("), F.concat_ws(", ", *[_literal(F.col(f.name), f.dataType) for f in df.schema.fields]), F.lit(")"))
    head = f"INSERT INTO `{table}` ({names}) VALUES "
    if max_bytes:
        return df.select(values.alias("value")).mapInArrow(_pack(head, max_bytes), "value string")
    return df.select(F.concat(F.lit(head), values, F.lit(";")).alias("value"))


def write_sql_script(tables: dict[str, DataFrame], path: str, max_bytes: int = 0) -> DataFrame:
    """Write ``<path>/<table>/schema.sql`` and ``<path>/<table>/rows`` for each table.

    With ``max_bytes`` an INSERT holds as many rows as that allows, which replays
    much faster; otherwise each row has its own.
    Returns one row per table: tabla and sentencias (INSERT statements written).
    """
    spark = next(iter(tables.values())).sparkSession

    def script(item):
        name, df = item
        ddl = spark.createDataFrame([(create_table_statement(name, df.schema),)], "value string")
        ddl.coalesce(1).write.text(f"{path}/{name}/schema.sql")
        to_insert_statements(df, name, max_bytes).write.text(f"{path}/{name}/rows")
        return (name, spark.read.text(f"{path}/{name}/rows").count())

    out = _each(script, list(tables.items()))
    return spark.createDataFrame(out, "tabla string, sentencias bigint")
