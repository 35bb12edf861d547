"""An inverted index kept as an ordinary postings table.

A posting is one row per (key, column, term) with the term's positions in
that column's text. Tokens are maximal runs of Unicode letters and digits,
lower-cased with accents kept and no stop words. Lookups filter postings on
``termino`` (pushed down to Parquet, where the index is clustered by term)
and semi-join the matching keys back to the table, so base rows are never
scanned for text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.functions.expressions import query_tokens, tokens, trigrams


def build_index(df: DataFrame, key: str, columns: Sequence[str], column_name: str = "columna") -> DataFrame:
    """Postings of ``columns`` of ``df``: key, columna, termino, posiciones.

    Positions count tokens from 0 within one column's text and come back
    sorted and distinct. NULL, empty or token-less text gives no rows. If a
    key occurs twice, its positions are merged.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("t")) for c in columns])
    long = df.select(F.col(key), F.explode(cells).alias("u")).select(
        F.col(key), F.col("u.c").alias(column_name), F.col("u.t").alias("_text")
    )
    toks = long.select(
        F.col(key), F.col(column_name), F.posexplode(tokens("_text")).alias("_pos", "termino")
    )
    return toks.groupBy(key, column_name, "termino").agg(
        F.array_sort(F.collect_set(F.col("_pos").cast("int"))).alias("posiciones")
    )


def single_column_index(df: DataFrame, key: str, column: str) -> DataFrame:
    """Postings of one column without the ``columna`` label: key, termino, posiciones."""
    return build_index(df, key, [column]).drop("columna")


def _postings_for(index: DataFrame, terms: Sequence[str], columns: Sequence[str] | None) -> DataFrame:
    p = index.where(F.col("termino").isin(list(terms)))
    if columns is not None and "columna" in index.columns:
        p = p.where(F.col("columna").isin(list(columns)))
    return p


def matching_keys(index: DataFrame, key: str, text: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys whose indexed text contains ``text``: a word, or a phrase in order.

    A word matches a whole token. Several words form a phrase: their tokens
    must sit at positions p, p+1, ... in the same column. The postings of all
    terms are read at once and counted by the place where the phrase would start.
    """
    terms = query_tokens(text)
    group = [key] + (["columna"] if "columna" in index.columns else [])
    if not terms:
        return index.where(F.lit(False)).select(key)
    if len(terms) == 1:
        return _postings_for(index, terms, columns).select(key).distinct()
    places = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(i).alias("i")) for i, t in enumerate(terms)])
    starts = (
        _postings_for(index, terms, columns)
        .select(*group, "posiciones", F.explode(F.filter(places, lambda x: x["t"] == F.col("termino"))).alias("x"))
        .select(*group, F.explode("posiciones").alias("p"), "x.i")
    )
    whole = starts.groupBy(*group, F.col("p") - F.col("i")).agg(F.count("*").alias("n")).where(F.col("n") == len(terms))
    return whole.select(key).distinct()


def contains(df: DataFrame, index: DataFrame, key: str, text: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose indexed columns contain the word or phrase, unranked."""
    return df.join(matching_keys(index, key, text, columns), key, "left_semi")


def add_column(index: DataFrame, df: DataFrame, key: str, column: str) -> DataFrame:
    """Index one more column of ``df``; postings of other columns are unchanged."""
    return index.where(F.col("columna") != F.lit(column)).unionByName(build_index(df, key, [column]))


def drop_column(index: DataFrame, column: str) -> DataFrame:
    """Remove every posting of ``column``."""
    return index.where(F.col("columna") != F.lit(column))


def latest_changes(changes: DataFrame, key: str, seq: str, keep: Sequence[str]) -> DataFrame:
    """The change with the largest ``seq`` per key, whatever the arrival order.

    ``max_by`` combines map-side, so a key that changes very often is reduced
    in each task before the shuffle.
    """
    packed = F.struct(F.col(seq), *[F.col(c) for c in keep])
    latest = changes.groupBy(key).agg(F.max_by(packed, F.col(seq)).alias("_c"))
    return latest.select(key, "_c.*")


def apply_changes(
    index: DataFrame,
    latest: DataFrame,
    key: str,
    columns: Sequence[str],
    action: str = "accion",
    single_column: bool = False,
) -> DataFrame:
    """Bring postings up to date with the latest change per key.

    ``latest`` holds at most one change per key (``latest_changes``), or
    several rows of one key that all insert (their positions are merged).
    DELETE removes the key; INSERT and UPDATE replace its postings with
    those of the new values. Keys without a change keep their postings.
    """
    changed = latest.select(key).where(F.col(key).isNotNull()).distinct()
    kept = index.join(changed, key, "left_anti")
    upserts = latest.where(F.col(key).isNotNull() & (F.col(action) != F.lit("DELETE")))
    fresh = single_column_index(upserts, key, columns[0]) if single_column else build_index(upserts, key, list(columns))
    return kept.unionByName(fresh)


def apply_to_rows(rows: DataFrame, latest: DataFrame, key: str, columns: Sequence[str], action: str = "accion") -> DataFrame:
    """The table after the changes: deleted keys gone, changed columns replaced.

    Inserted keys that were absent get a row with the changed columns and
    NULL elsewhere.
    """
    ch = latest.select(
        F.col(key), F.col(action).alias("_a"), *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_here")
    )
    joined = rows.withColumn("_row", F.lit(True)).join(ch, key, "full_outer")
    here = F.col("_here").isNotNull()
    cols = [F.col(key)]
    for c in rows.columns:
        if c == key:
            continue
        if c in columns:
            cols.append(F.when(here, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    keep = (F.col("_row").isNotNull() & ~here) | (here & (F.col("_a") != F.lit("DELETE")))
    return joined.where(keep).select(*cols)


def term_frequencies(index: DataFrame, key: str) -> DataFrame:
    """Per term: rows (documents) holding it and its total occurrences."""
    per_doc = index.select("termino", F.size("posiciones").alias("_n"))
    if "columna" in index.columns:
        per_doc = index.groupBy("termino", key).agg(F.sum(F.size("posiciones")).alias("_n"))
    return per_doc.groupBy("termino").agg(
        F.count(F.lit(1)).cast("bigint").alias("documentos"),
        F.sum("_n").cast("bigint").alias("apariciones"),
    )


def top_terms_approx(df: DataFrame, column: str, k: int = 100, tracked: int = 100_000) -> DataFrame:
    """Approximate top-``k`` terms by number of rows holding them.

    Each row's terms are de-duplicated in the row, then a frequent-items
    sketch is merged across tasks: no shuffle of postings at all.
    """
    terms = df.select(F.explode(F.array_distinct(tokens(column))).alias("termino"))
    top = terms.agg(F.expr(f"approx_top_k(termino, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("termino"), F.col("t.count").cast("double").alias("documentos_aprox")
    )


def trigram_index(df: DataFrame, key: str, column: str) -> DataFrame:
    """Runs of three characters in ``column`` as terms: key, termino."""
    return df.select(key, F.explode(trigrams(column)).alias("termino")).distinct()


def holding_all(index: DataFrame, key: str, terms: Sequence[str]) -> DataFrame:
    """Keys that have every one of ``terms``."""
    found = index.where(F.col("termino").isin(list(terms))).groupBy(key).agg(F.count_distinct("termino").alias("n"))
    return found.where(F.col("n") == len(set(terms))).select(key)


def term_ranges(postings: DataFrame) -> DataFrame:
    """The first and last term in each file of stored postings, and how many it holds: file, first, last, postings.

    Spark sorts rows to find the least text of a group. So a file's postings are
    counted by term first, and a task sorts terms instead of all postings.
    """
    terms = postings.groupBy(F.col("_metadata.file_path").alias("file"), "termino").agg(F.count("*").alias("n"))
    return terms.groupBy("file").agg(F.min("termino").alias("first"), F.max("termino").alias("last"), F.sum("n").alias("postings"))


def write_index(index: DataFrame, path: str, key: str) -> DataFrame:
    """Write postings in order of term and key, with a catalogue of the terms in each file.

    Files hold ranges of (term, key), so the postings of a very common term are
    spread over several tasks and files.
    """
    spark = index.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index.repartitionByRange(n, "termino", key).sortWithinPartitions("termino", key).write.parquet(f"{path}/postings")
    written = spark.read.schema(index.schema).parquet(f"{path}/postings")
    term_ranges(written).coalesce(1).write.parquet(f"{path}/files")
    return written


def open_index(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """Postings of a stored index from only the files that can hold one of ``terms``."""
    schema = spark.read.parquet(f"{path}/postings").schema
    holds = F.exists(F.array(*(F.lit(t) for t in terms)), lambda t: t.between(F.col("first"), F.col("last"))) if terms else F.lit(False)
    files = [r["file"] for r in spark.read.parquet(f"{path}/files").where(holds).collect()]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
