"""Warehouses registered twice, folded into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.plans.clients import CUSTOMERS_AFTER_UPSERT_SQL, PAYLOAD_LATEST_RECORDS_SQL, USERS_AFTER_UPSERT_SQL, upsert_links
from ordenia.plans.customers import duplicates
from ordenia.sources.tables import read_table
from ordenia.storage import new_run_dir, write_version


def move_rows(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """``rows`` with the warehouses in ``moved`` (id_almacen, queda) replaced by those that stay; no row is lost."""
    found = rows.join(moved, "id_almacen", "left").withColumn("id_almacen", F.coalesce("queda", "id_almacen"))
    return found.select(rows.columns)


def warehouse_duplicate_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold warehouses of one code and company into the first, then run the warehouse upsert, which they block.

    Writes new versions of warehouses, orders, links, customers and users. If a
    link would still match two warehouses, an error is raised before any of
    them. Returns one row per remaining warehouse: the ids folded into it, and
    how many orders and links point to it.
    """
    almacen, pedidos, links = (read_table(spark, sf_dir, name) for name in ("almacen", "pedidos", "usuarios_almacen"))
    run = new_run_dir(spark, "warehouse_duplicate_merge")
    # read back from files of known size, so that orders, which name few warehouses, needn't be shuffled by them
    kept = write_version(duplicates(almacen, "clave_sap", "id_almacen"), f"{run}/fusiones")
    moved = kept.select(F.explode("fusionados").alias("id_almacen"), F.col("id_almacen").alias("queda"))
    remaining = almacen.join(moved, "id_almacen", "left_anti").select(almacen.columns)
    links = upsert_links(spark, sf_dir, move_rows(links, moved), remaining, run)
    remaining = write_version(remaining, f"{run}/almacen")
    pedidos = write_version(move_rows(pedidos, moved), f"{run}/pedidos")

    report = remaining.select("id_almacen").join(kept, "id_almacen", "left")
    for name, rows in (("n_pedidos", pedidos), ("n_enlaces", links)):
        report = report.join(rows.groupBy("id_almacen").agg(F.count("*").alias(name)), "id_almacen", "left")
    return report.select(
        "id_almacen", F.coalesce("fusionados", F.array().cast("array<bigint>")).alias("fusionados"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_pedidos", "n_enlaces")],
    )


# Reference SQL (DuckDB).
MERGED_WAREHOUSES_SQL = f"""
WITH stays AS (SELECT id_almacen, min(id_almacen) OVER (PARTITION BY lower(rtrim(clave_sap, ' ')), id_empresa) AS queda FROM almacen),
clientes_nuevos AS ({CUSTOMERS_AFTER_UPSERT_SQL}), usuarios_nuevos AS ({USERS_AFTER_UPSERT_SQL}), ultimos AS ({PAYLOAD_LATEST_RECORDS_SQL}),
pares AS (
    SELECT DISTINCT u.id_usuario, s.queda AS id_almacen
    FROM ultimos r
    JOIN clientes_nuevos c ON lower(rtrim(c.cardcode, ' ')) = lower(rtrim(r.cardcode, ' '))
    JOIN usuarios_nuevos u ON u.id_cliente = c.id_cliente AND u.id_empresa = r.id_empresa
    JOIN almacen a ON a.id_empresa = c.id_empresa AND lower(rtrim(a.clave_sap, ' ')) = lower(rtrim(r.warehouseCode, ' '))
    JOIN stays s ON s.id_almacen = a.id_almacen
),
enlaces AS (
    SELECT coalesce(p.id_almacen, s.queda, l.id_almacen) AS id_almacen
    FROM usuarios_almacen l LEFT JOIN stays s USING (id_almacen) LEFT JOIN pares p USING (id_usuario)
    UNION ALL
    SELECT id_almacen FROM pares WHERE id_usuario NOT IN (SELECT id_usuario FROM usuarios_almacen)
)
SELECT queda AS id_almacen,
    coalesce(list(id_almacen ORDER BY id_almacen) FILTER (id_almacen <> queda), []) AS fusionados,
    (SELECT count(*) FROM pedidos p JOIN stays o USING (id_almacen) WHERE o.queda = s.queda) AS n_pedidos,
    (SELECT count(*) FROM enlaces e WHERE e.id_almacen = s.queda) AS n_enlaces
FROM stays s GROUP BY queda
"""
