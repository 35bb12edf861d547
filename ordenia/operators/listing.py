"""Listing operators: display labels, search column, totals, sorting and paging.

The page is planned as one ``TakeOrderedAndProject`` (sort, offset and limit
adjacent and last), and the row total is a scalar subquery, so no operator
here moves all rows into one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordenia.functions.expressions import like_contains, natural_key, page_count, parse_dmy
from ordenia.storage import cut_lineage


class ListingError(ValueError):
    """Invalid listing parameters (sort column, direction, page, size)."""


def project(df: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Computed and constant columns under display names, in the given order."""
    return df.select(*[expr.alias(name) for name, expr in labels.items()])


def with_search_text(df: DataFrame, cols: Sequence[Column | str], name: str = "search_index") -> DataFrame:
    """One searchable string: the given values joined by single spaces, NULL as empty."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return df.withColumn(name, F.concat_ws(" ", *parts))


def search(df: DataFrame, col: str, term: str | None) -> DataFrame:
    """Keep rows whose ``col`` contains ``term`` (LIKE wildcards allowed).

    A NULL, empty or all-blank term keeps every row. Matching ignores case
    and respects accents.
    """
    if term is None or term.rstrip(" ") == "":
        return df
    return df.where(F.coalesce(like_contains(col, term), F.lit(False)))


def check_direction(direction: str | None) -> bool:
    """True for descending; raise ListingError unless ASC or DESC (any case)."""
    if direction is None or direction.upper() not in ("ASC", "DESC"):
        raise ListingError(f"invalid sort direction {direction!r}: use ASC or DESC")
    return direction.upper() == "DESC"


def resolve_column(columns: Sequence[str], name: str) -> str:
    """The listing column called ``name``, compared case-blind."""
    for c in columns:
        if c.lower() == name.lower():
            return c
    raise ListingError(f"unknown sort column {name!r}; choose one of {list(columns)}")


def sort_keys(
    df_columns: Sequence[str],
    column: str | None,
    direction: str,
    default: Sequence[Column],
    tie_break: Sequence[Column] = (),
    date_marker: str = "fecha",
) -> list[Column]:
    """Sort expressions for a caller-chosen column, or the default order.

    A column whose name contains ``date_marker`` holds ``dd/MM/yyyy`` text and
    is sorted as a date; any other column by its natural key (case-blind,
    numbers by value). ``tie_break`` makes pages deterministic.
    """
    descending = check_direction(direction)
    if column is None:
        return [*default, *tie_break]
    name = resolve_column(df_columns, column)
    key = parse_dmy(F.col(name)) if date_marker in name.lower() else natural_key(F.col(name))
    return [key.desc() if descending else key.asc(), *tie_break]


def _check_page(page: int, per_page: int) -> None:
    if not isinstance(page, int) or page < 1:
        raise ListingError(f"page must be a positive integer, got {page!r}")
    if not isinstance(per_page, int) or per_page < 1:
        raise ListingError(f"itemsPerPage must be a positive integer, got {per_page!r}")


def page_metadata(total: Column, page: int, per_page: int) -> list[Column]:
    """totalPages, page, itemsPerPage and totalItems."""
    return [
        page_count(total, per_page).alias("totalPages"),
        F.lit(page).cast("int").alias("page"),
        F.lit(per_page).cast("int").alias("itemsPerPage"),
        total.cast("bigint").alias("totalItems"),
    ]


def page_keys(df: DataFrame, key: str, order: Sequence[Column], page: int, per_page: int, gathered: int = 10_000) -> tuple[list, int]:
    """``key`` of each row on one sorted page of ``df``, and the number of all rows.

    ``df`` is evaluated once, so it should hold no more than ``key`` and what
    ``order`` needs. Up to ``gathered`` rows
    from the top are found by each task's best. For a page further down, the keys
    are dealt into sort ranges, whose row counts tell which range holds the page:
    only that one is sorted.
    """
    _check_page(page, per_page)
    start = (page - 1) * per_page
    if start + per_page <= gathered:
        kept = df.persist()
        try:
            total = kept.count()
            return [r[0] for r in kept.orderBy(*order).offset(start).limit(per_page).select(key).collect()], total
        finally:
            kept.unpersist()
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    before, holding = 0, []
    for number, n in sorted(map(tuple, dealt.groupBy("_range").count().collect())):
        if before < start + per_page and before + n > start:
            holding.append((number, before))
        before += n
    if not holding:
        return [], before
    rows = dealt.where(F.col("_range").isin([number for number, _ in holding])).orderBy(*order)
    return [r[0] for r in rows.offset(start - holding[0][1]).limit(per_page).select(key).collect()], before


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    page: int = 1,
    per_page: int = 16,
    skip: bool = False,
    output: Sequence[str] | None = None,
) -> DataFrame:
    """One sorted page of ``df`` with totalPages, page, itemsPerPage, totalItems.

    Pages are 1-based. With ``skip`` every row is returned, still sorted and
    still carrying the metadata. A page past the end is empty.
    """
    _check_page(page, per_page)
    cols = list(output or df.columns)
    total = df.select(F.count(F.lit(1))).scalar()
    sorted_df = df.orderBy(*order)
    if not skip:
        sorted_df = sorted_df.offset((page - 1) * per_page).limit(per_page)
    return sorted_df.select(*cols, *page_metadata(total, page, per_page))
