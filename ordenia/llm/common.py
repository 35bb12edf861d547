"""Column expressions and table steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.storage import new_run_dir, write_version

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"


def read_rows(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A corpus table, ``<folder>/<table>.parquet``, as one file or a folder of files."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def words(text: Column) -> Column:
    """Words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda is otherwise computed again for every array
    element, since the optimizer merges adjacent projections.
    """
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; equal texts have equal keys, null has its own."""
    return F.coalesce(F.unhex(F.md5(text.cast("binary"))), F.lit(b"").cast("binary"))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks. The size of the files is known when the next join is planned, so a
    small table is broadcast and a large one is shuffled.
    """
    return write_version(df, new_run_dir(df.sparkSession, job))


def running_total(
    df: DataFrame, by: list[str], part: str, order: list[Column], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over earlier rows of the same ``by``.

    Rows are ordered by ``part``, then ``order``. Each part is summed in its own
    task and the sums of earlier parts are added, so no task needs all rows of a
    ``by``. ``by`` and ``part`` hold no nulls; ``df`` is read twice.
    """
    earlier = Window.unboundedPreceding, -1
    sums = df.groupBy(*by, part).agg(F.sum(amount).alias("_sum"))
    parts = Window.partitionBy(*by).orderBy(part).rowsBetween(*earlier)
    before = sums.select(*by, part, F.coalesce(F.sum("_sum").over(parts), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, part).orderBy(*order).rowsBetween(*earlier)
    own = F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return df.join(before, [*by, part]).withColumn(name, F.col("_before") + own).drop("_before")


def look_up(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to the values that ``found`` holds for their ``key``.

    ``found`` has a row for each key, and in ``n`` how many rows have it. Keys of
    over a thousandth of all rows are at most a thousand: they are broadcast, so
    that the rows of a very common key stay spread over all tasks.
    """
    total = found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.col("n") * 1000 > total
    often = rows.join(F.broadcast(found.where(common).drop("n")), key)
    rare = rows.join(F.broadcast(found.where(common).select(key)), key, "left_anti")
    return often.unionByName(rare.join(found.where(~common).drop("n"), key))
