"""Tables loaded back from the text of an SQL script that ``snapshot.write_sql_script`` or a like tool wrote."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordenia.sources.snapshot import SQL_TYPES, SnapshotError
from ordenia.storage import cut_lineage, write_version

# A value and what follows it: a text in single quotes, or a word or number.
_VALUE = re.compile(r"\s*(?:'([^'\\]*(?:\\.[^'\\]*)*)'|([\w.+-]+))\s*([,)])", re.DOTALL)
_NEXT_ROW = re.compile(r"\s*,\s*\(")
_END = re.compile(r"\s*;\s*")
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
# What a letter after a backslash stands for; any other character stands for itself.
_ESCAPED = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "0": "\x00", "Z": "\x1a"}


def read_definition(text: str) -> T.StructType:
    """The schema that a ``CREATE TABLE`` statement declares."""
    types = {sql: name for name, sql in reversed(SQL_TYPES.items())}
    columns = re.findall(r"^\s*`(.+)` ([A-Z]+(?:\(\d+\))?),?$", text, re.MULTILINE)
    if not columns or any(sql not in types for _, sql in columns):
        raise SnapshotError(f"not a table definition that can be read: {text[:200]!r}")
    return T.StructType([T.StructField(name, T._parse_datatype_string(types[sql])) for name, sql in columns])


def read_rows(statement: str, columns: list[str]) -> list[list[str | None]]:
    """The values of an ``INSERT`` statement as texts, row by row; null for NULL."""
    head = re.compile(r"INSERT INTO `[^`]+` \((.+?)\) VALUES \(").match(statement)
    if not head or head[1] != ", ".join(f"`{c}`" for c in columns):
        raise SnapshotError(f"not an insert of this table: {statement[:200]!r}")
    rows, row, at = [], [], head.end()
    while True:
        value = _VALUE.match(statement, at)
        if not value:
            raise SnapshotError(f"no value at character {at}: {statement[at : at + 100]!r}")
        text, word, after = value.groups()
        row.append(_ESCAPE.sub(lambda m: _ESCAPED.get(m[1], m[1]), text) if word is None else None if word == "NULL" else word)
        at = value.end()
        if after == ",":
            continue
        if len(row) != len(columns):
            raise SnapshotError(f"{len(row)} values for {len(columns)} columns before character {at}")
        rows.append(row)
        if _END.fullmatch(statement, at):
            return rows
        if not (more := _NEXT_ROW.match(statement, at)):
            raise SnapshotError(f"no end of the statement at character {at}: {statement[at : at + 100]!r}")
        row, at = [], more.end()


def _typed(field: T.StructField) -> Column:
    """A value's text as its column's type; an error if it is none of that type."""
    text = F.col(f"`{field.name}`")
    value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"column {field.name} can't hold "), text)).cast(field.dataType)
    return F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).alias(field.name)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one table's script: ``<path>/schema.sql`` and, a statement a line, ``<path>/rows``."""
    schema = read_definition(spark.read.text(f"{path}/schema.sql", wholetext=True).first()[0])
    texts = pa.schema([(name, pa.string()) for name in schema.names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for statement in batch.column(0):
                columns = zip(*read_rows(statement.as_py(), schema.names))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], schema=texts)

    held = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
    return spark.read.text(f"{path}/rows").mapInArrow(read, held).select(*map(_typed, schema.fields))


def load_script(spark: SparkSession, script: str, names: list[str], out_dir: str) -> dict[str, DataFrame]:
    """Write the tables ``names`` of a script under ``out_dir`` and return them.

    All statements are read before the first table is written, so one that
    can't be read raises an error and leaves no table.
    """
    read = {name: cut_lineage(load_table(spark, f"{script}/{name}")) for name in names}
    return {name: write_version(df, f"{out_dir}/{name}") for name, df in read.items()}
