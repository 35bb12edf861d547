"""Customer search jobs: postings index build, upkeep and lookups.

The index covers a customer's search column (``indice_busqueda``) and, in
its multi-column form, also ``cardname`` and ``alias``. Tracked changes
(``indice_cambios``) carry a sequence number; only the latest change per
customer counts, whatever order the rows arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordenia.functions.expressions import like_trigrams, query_tokens
from ordenia.operators import fulltext
from ordenia.operators.listing import search
from ordenia.sources.tables import read_table
from ordenia.storage import files_digest, new_run_dir, once, shared_root

KEY = "id_cliente"
SEARCH_COLUMN = "indice_busqueda"
INDEXED_COLUMNS = ["cardname", "alias", "indice_busqueda"]
CHANGE_COLUMNS = ["accion", "cardname", "alias", "indice_busqueda"]

# The word and phrase the registered lookups search for.
WORD = "TEBÉ"
PHRASE = "sa de cv"
FRAGMENT = "LUSUN"


def _clientes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "clientes")


def latest_customer_changes(changes: DataFrame) -> DataFrame:
    """The latest tracked change per customer (largest seq)."""
    return fulltext.latest_changes(changes, KEY, "seq", CHANGE_COLUMNS)


def current_customers(clientes: DataFrame, changes: DataFrame) -> DataFrame:
    """Customers with the latest tracked change of each applied."""
    latest = latest_customer_changes(changes)
    return fulltext.apply_to_rows(clientes, latest, KEY, INDEXED_COLUMNS)


def search_index_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Postings of the customers' search column, written clustered by term."""
    index = fulltext.build_index(_clientes(spark, sf_dir), KEY, [SEARCH_COLUMN])
    return fulltext.write_index(index, new_run_dir(spark, "search_index_build"), KEY)


def search_index_multi_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One index over cardname, alias and the search column."""
    return fulltext.build_index(_clientes(spark, sf_dir), KEY, INDEXED_COLUMNS)


def _stored_index(spark: SparkSession, clientes: DataFrame, name: str, build: Callable[[], DataFrame]) -> str:
    """Folder of an index that is written once for each state of the customer table, and lasts until its files change."""
    ref = f"{shared_root(spark)}/ordenia/search-index/{files_digest(spark, clientes)}-{name}.ref"
    return once(spark, ref, new_run_dir(spark, "search-index"), lambda folder: fulltext.write_index(build(), folder, KEY))


def find_customers(spark: SparkSession, sf_dir: str, text: str, columns: list[str]) -> DataFrame:
    """Customers with a word or phrase in one of ``columns``, found in the stored index of those columns.

    A search opens only the index files whose range of terms holds one of its own.
    """
    clientes = _clientes(spark, sf_dir)
    path = _stored_index(spark, clientes, "-".join(columns), lambda: fulltext.build_index(clientes, KEY, columns))
    return fulltext.contains(clientes, fulltext.open_index(spark, path, query_tokens(text)), KEY, text)


def find_fragment(spark: SparkSession, sf_dir: str, fragment: str) -> DataFrame:
    """Customers whose search column is LIKE ``%fragment%``, wildcards allowed.

    Those that hold all of the fragment's runs of three characters are found in
    a stored index, and only they are compared. A fragment without such a run is
    compared with every customer.
    """
    clientes = _clientes(spark, sf_dir)
    if runs := like_trigrams(fragment):
        path = _stored_index(spark, clientes, f"{SEARCH_COLUMN}-trigrams", lambda: fulltext.trigram_index(clientes, KEY, SEARCH_COLUMN))
        clientes = clientes.join(fulltext.holding_all(fulltext.open_index(spark, path, runs), KEY, runs), KEY, "left_semi")
    return search(clientes, SEARCH_COLUMN, fragment)


def search_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose search column holds the word, as a whole token."""
    return find_customers(spark, sf_dir, WORD, [SEARCH_COLUMN])


def search_phrase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose search column holds the phrase, words adjacent and in order."""
    return find_customers(spark, sf_dir, PHRASE, [SEARCH_COLUMN])


def search_word_any_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers with the word in cardname, alias or the search column (once each)."""
    return find_customers(spark, sf_dir, WORD, INDEXED_COLUMNS)


def search_index_add_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The search-column index with alias added."""
    clientes = _clientes(spark, sf_dir)
    index = fulltext.build_index(clientes, KEY, [SEARCH_COLUMN])
    return fulltext.add_column(index, clientes, KEY, "alias")


def search_index_drop_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The multi-column index with alias dropped."""
    index = fulltext.build_index(_clientes(spark, sf_dir), KEY, INDEXED_COLUMNS)
    return fulltext.drop_column(index, "alias")


def _applied_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    clientes = _clientes(spark, sf_dir)
    index = fulltext.build_index(clientes, KEY, INDEXED_COLUMNS)
    latest = latest_customer_changes(read_table(spark, sf_dir, "indice_cambios"))
    return fulltext.apply_changes(index, latest, KEY, INDEXED_COLUMNS)


def search_index_apply_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The multi-column index brought up to date with the tracked changes; written."""
    updated = _applied_index(spark, sf_dir)
    return fulltext.write_index(updated, new_run_dir(spark, "search_index_apply_changes"), KEY)


def search_index_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full repopulation from the current customer rows, to a new location."""
    rows = current_customers(_clientes(spark, sf_dir), read_table(spark, sf_dir, "indice_cambios"))
    index = fulltext.build_index(rows, KEY, INDEXED_COLUMNS)
    return fulltext.write_index(index, new_run_dir(spark, "search_index_rebuild"), KEY)


def search_word_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers holding the word in any indexed column after the tracked changes."""
    return fulltext.matching_keys(_applied_index(spark, sf_dir), KEY, WORD)


def customer_substring_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose search column contains the fragment anywhere (case-blind)."""
    return find_fragment(spark, sf_dir, FRAGMENT)


def search_term_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per term of the search column: customers holding it and total occurrences."""
    index = fulltext.single_column_index(_clientes(spark, sf_dir), KEY, SEARCH_COLUMN)
    return fulltext.term_frequencies(index, KEY)


def search_top_terms_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 terms held by the most customers, from a frequent-items sketch."""
    return fulltext.top_terms_approx(_clientes(spark, sf_dir), SEARCH_COLUMN, k=100)


# --- reference SQL (DuckDB, tables registered as views under their names) ---

_TOKENS = r"list_transform(regexp_extract_all({col}, '[\p{{L}}\p{{N}}]+'), lambda x: lower(x))"


def _postings_sql(cells: str) -> str:
    """Postings of a (id_cliente, columna, texto) relation."""
    return f"""
toks AS (SELECT id_cliente, columna, {_TOKENS.format(col='texto')} AS t FROM ({cells})),
pos AS (SELECT id_cliente, columna, unnest(t) AS termino, unnest(range(len(t))) AS p FROM toks WHERE len(t) > 0),
postings AS (
  SELECT id_cliente, columna, termino, list_sort(list_distinct(list(CAST(p AS INTEGER)))) AS posiciones
  FROM pos GROUP BY id_cliente, columna, termino
)"""


def _cells_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT id_cliente, '{c}' AS columna, {c} AS texto FROM {table}" for c in columns)


_CURRENT_CTE = """
latest AS (
  SELECT * FROM indice_cambios QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY seq DESC) = 1
),
current_rows AS (
  SELECT c.id_cliente, c.cardname, c.alias, c.indice_busqueda FROM clientes c
  WHERE c.id_cliente NOT IN (SELECT id_cliente FROM latest)
  UNION ALL
  SELECT id_cliente, cardname, alias, indice_busqueda FROM latest WHERE accion <> 'DELETE'
)"""

SEARCH_COLUMN_POSTINGS_SQL = f"WITH {_postings_sql(_cells_sql('clientes', ['indice_busqueda']))} SELECT * FROM postings"

MULTI_COLUMN_POSTINGS_SQL = f"WITH {_postings_sql(_cells_sql('clientes', INDEXED_COLUMNS))} SELECT * FROM postings"

POSTINGS_WITH_ALIAS_ADDED_SQL = (
    f"WITH {_postings_sql(_cells_sql('clientes', ['indice_busqueda', 'alias']))} SELECT * FROM postings"
)

POSTINGS_WITHOUT_ALIAS_SQL = (
    f"WITH {_postings_sql(_cells_sql('clientes', ['cardname', 'indice_busqueda']))} SELECT * FROM postings"
)

POSTINGS_AFTER_CHANGES_SQL = (
    f"WITH {_CURRENT_CTE}, {_postings_sql(_cells_sql('current_rows', INDEXED_COLUMNS))} SELECT * FROM postings"
)

CUSTOMERS_WITH_WORD_SQL = (
    "SELECT * FROM clientes WHERE list_contains("
    + _TOKENS.format(col="indice_busqueda")
    + ", 'tebé')"
)

CUSTOMERS_WITH_PHRASE_SQL = f"""
WITH t AS (SELECT id_cliente, {_TOKENS.format(col='indice_busqueda')} AS k FROM clientes)
SELECT c.* FROM clientes c WHERE c.id_cliente IN (
  SELECT id_cliente FROM t, range(len(k)) r(i)
  WHERE k[i + 1] = 'sa' AND k[i + 2] = 'de' AND k[i + 3] = 'cv'
)
"""

CUSTOMERS_WITH_WORD_ANY_COLUMN_SQL = (
    "SELECT * FROM clientes WHERE "
    + " OR ".join(f"COALESCE(list_contains({_TOKENS.format(col=c)}, 'tebé'), FALSE)" for c in INDEXED_COLUMNS)
)

CURRENT_CUSTOMERS_WITH_WORD_SQL = f"""
WITH {_CURRENT_CTE}
SELECT DISTINCT id_cliente FROM current_rows WHERE
  {' OR '.join(f"COALESCE(list_contains({_TOKENS.format(col=c)}, 'tebé'), FALSE)" for c in INDEXED_COLUMNS)}
"""

CUSTOMERS_WITH_FRAGMENT_SQL = "SELECT * FROM clientes WHERE lower(indice_busqueda) LIKE '%lusun%'"

TERM_FREQUENCIES_SQL = f"""
WITH {_postings_sql(_cells_sql('clientes', ['indice_busqueda']))}
SELECT termino, CAST(COUNT(*) AS BIGINT) AS documentos, CAST(SUM(len(posiciones)) AS BIGINT) AS apariciones
FROM postings GROUP BY termino
"""
