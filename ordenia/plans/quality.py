"""Pre-sync data checks: conflicting keys, dangling ids and table profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.functions.expressions import norm_key
from ordenia.operators.quality import column_profile, key_conflicts, orphan_count
from ordenia.sources.tables import ALL_TABLES, read_table

# Every id reference of the ordering system: (table, column, referenced table).
REFERENCES = [
    ("pedidos", "id_cliente", "clientes"),
    ("pedidos", "id_usuario", "usuarios"),
    ("pedidos", "id_direccion", "clientes_direcciones"),
    ("pedidos", "id_almacen", "almacen"),
    ("pedidos", "id_empresa", "empresas"),
    ("plan_entregas", "id_pedido", "pedidos"),
    ("clientes", "id_empresa", "empresas"),
    ("clientes_direcciones", "id_cliente", "clientes"),
    ("usuarios", "id_cliente", "clientes"),
    ("usuarios_almacen", "id_usuario", "usuarios"),
    ("usuarios_almacen", "id_almacen", "almacen"),
]


def customer_duplicate_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer keys (normalised code, company) held by several customer rows."""
    clientes = read_table(spark, sf_dir, "clientes")
    return key_conflicts(
        clientes,
        {"cardcode": norm_key("cardcode"), "id_empresa": F.col("id_empresa")},
        [F.min("id_cliente").alias("min_id_cliente")],
        "n_clientes",
    )


def user_login_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logins (normalised) shared by several users, with how many companies."""
    usuarios = read_table(spark, sf_dir, "usuarios")
    return key_conflicts(
        usuarios,
        {"login": norm_key("usuario")},
        [F.count_distinct("id_empresa").cast("bigint").alias("n_empresas")],
        "n_usuarios",
    )


def warehouse_code_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warehouse codes (normalised) naming several warehouses of one company."""
    almacen = read_table(spark, sf_dir, "almacen")
    return key_conflicts(
        almacen,
        {"clave": norm_key("clave_sap"), "id_empresa": F.col("id_empresa")},
        [F.min("id_almacen").alias("min_id_almacen")],
        "n_almacenes",
    )


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per id reference: rows whose non-NULL id points to no row (zeros listed)."""
    tables = {n: read_table(spark, sf_dir, n) for n in {t for r in REFERENCES for t in (r[0], r[2])}}
    parts = [
        orphan_count(tables[t], col, tables[ref], col).select(F.lit(f"{t}.{col}").alias("referencia"), "huerfanos")
        for t, col, ref in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per table and column of all tables: type, rows, NULLs, distinct values.

    Every table is read with its declared schema; a table whose stored
    schema differs fails the job before any data is read.
    """
    tables = {n: read_table(spark, sf_dir, n) for n in ALL_TABLES}
    parts = [column_profile(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).drop("_i")


# --- reference SQL (DuckDB, tables registered as views under their names) ---

CUSTOMER_DUPLICATE_CODES_SQL = """
SELECT lower(rtrim(cardcode)) AS cardcode, id_empresa, CAST(COUNT(*) AS BIGINT) AS n_clientes,
       min(id_cliente) AS min_id_cliente
FROM clientes GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

USER_LOGIN_CONFLICTS_SQL = """
SELECT lower(rtrim(usuario)) AS login, CAST(COUNT(*) AS BIGINT) AS n_usuarios,
       CAST(COUNT(DISTINCT id_empresa) AS BIGINT) AS n_empresas
FROM usuarios WHERE usuario IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

WAREHOUSE_CODE_CONFLICTS_SQL = """
SELECT lower(rtrim(clave_sap)) AS clave, id_empresa, CAST(COUNT(*) AS BIGINT) AS n_almacenes,
       min(id_almacen) AS min_id_almacen
FROM almacen GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS referencia, CAST(COUNT(*) AS BIGINT) AS huerfanos FROM {t} x "
    f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r} y WHERE y.{c} = x.{c})"
    for t, c, r in REFERENCES
)


def _profile_sql() -> str:
    from ordenia.sources.tables import SCHEMAS

    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS tabla, '{f.name}' AS columna, '{f.dataType.simpleString()}' AS tipo, "
                f"CAST(COUNT(*) AS BIGINT) AS filas, CAST(COUNT(*) - COUNT({f.name}) AS BIGINT) AS nulos, "
                f"CAST(COUNT(DISTINCT {f.name}) AS BIGINT) AS distintos FROM {table}"
            )
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
