"""Data-quality operators: key conflicts, dangling references, column profiles.

Each is a grouped aggregate with map-side combine, so a hot key or a very
common value is reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_conflicts(df: DataFrame, keys: Mapping[str, Column], aggs: Sequence[Column], count_name: str) -> DataFrame:
    """Keys held by two or more rows, with the row count and extra aggregates.

    Rows with a NULL key part are ignored.
    """
    inner = {name: f"_key_{i}" for i, name in enumerate(keys)}
    keyed = df.select(*[expr.alias(inner[name]) for name, expr in keys.items()], "*")
    for name in keys:
        keyed = keyed.where(F.col(inner[name]).isNotNull())
    grouped = keyed.groupBy(*inner.values()).agg(F.count(F.lit(1)).cast("bigint").alias(count_name), *aggs)
    out = grouped.where(F.col(count_name) > 1)
    return out.select(*[F.col(inner[n]).alias(n) for n in keys], *[c for c in out.columns if c not in inner.values()])


def orphan_count(referencing: DataFrame, column: str, referenced: DataFrame, ref_column: str) -> DataFrame:
    """One row: how many referencing rows hold a non-NULL id absent from the target.

    Referencing values are counted per distinct value first, so a value used
    by millions of rows is one row in the join; repeated rows still count
    each time through the summed counts.
    """
    values = referencing.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    targets = referenced.select(F.col(ref_column).alias("_v")).where(F.col("_v").isNotNull())
    missing = values.join(targets, "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("huerfanos"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type name, row count, NULL count and distinct non-NULL values.

    Text values are compared by a 256-bit digest, so that long ones aren't
    shuffled; others as text. Columns are
    unpivoted to (column, value), counted per distinct pair, then summed per
    column: two combining aggregates instead of one distinct count per column.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    value = lambda c: F.sha2(c, 256) if types[c] == "string" else F.col(c).cast("string")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), value(c).alias("v")) for c in cols]))
    long = df.select(cells.alias("u")).select("u.c", "u.v")
    per_value = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("c").agg(
        F.sum("n").cast("bigint").alias("filas"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("nulos"),
        F.count("v").cast("bigint").alias("distintos"),
    )
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(table, c, types[c], i) for i, c in enumerate(cols)], "tabla string, columna string, tipo string, _i int"
    )
    joined = meta.join(per_col, meta["columna"] == per_col["c"], "left")
    return joined.select(
        "tabla",
        "columna",
        "tipo",
        F.coalesce(F.col("filas"), F.lit(0).cast("bigint")).alias("filas"),
        F.coalesce(F.col("nulos"), F.lit(0).cast("bigint")).alias("nulos"),
        F.coalesce(F.col("distintos"), F.lit(0).cast("bigint")).alias("distintos"),
        "_i",
    )
