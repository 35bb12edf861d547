"""The order listing as stored pages, so that a client opens any page without running the listing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.functions.expressions import local_datetime, page_count
from ordenia.plans.orders import AS_OF_UTC, LISTING_COLUMNS, label_orders, listed_orders, load_listing_tables
from ordenia.storage import cut_lineage, new_run_dir, path_exists

#: The listing over all companies.
ALL_COMPANIES = 0
#: Pages in a folder: to read one page is to read one small folder.
FOLDER_PAGES = 2_000
#: Order ids that one window numbers; orders are counted by this many ids to tell how many come before.
NUMBERED_IDS = 50_000

PAGE_COLUMNS = ", ".join(
    [
        *(f"`{c}` {'int' if c == 'N° Entregas' else 'string'}" for c in LISTING_COLUMNS),
        "totalPages bigint, page int, itemsPerPage int, totalItems bigint, id_pedido bigint",
    ]
)


def number_orders(rows: DataFrame) -> DataFrame:
    """Add n (from 1, largest id_pedido first) and totalItems to the orders of each id_empresa.

    Orders are numbered by ranges of ids, so that no task needs a whole listing.
    """
    listing, part = ["id_empresa"], ["id_empresa", "_ids"]
    rows = rows.withColumn("_ids", F.floor(F.col("id_pedido") / NUMBERED_IDS))
    larger = Window.partitionBy(*listing).orderBy(F.desc("_ids")).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*part).agg(F.count("*").alias("_n")).select(
        *part, F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(*listing)).alias("totalItems")
    )
    inside = Window.partitionBy(*part).orderBy(F.desc("id_pedido"))
    return rows.join(counts, part).withColumn("n", F.col("_before") + F.row_number().over(inside)).drop("_ids", "_before")


def store_pages(tables: dict[str, DataFrame], path: str, per_page: int = 16, now_utc: _dt.datetime | None = None) -> DataFrame:
    """Write every page of every listing under ``path``; return the stored rows, with id_empresa.

    There is a listing of each company's orders and one of all orders
    (``ALL_COMPANIES``). The listing itself runs once.
    """
    listed = label_orders(listed_orders(tables, today=local_datetime(now_utc).date()), "id_empresa").withColumnRenamed("_id", "id_pedido")
    companies = tables["empresas"].select("id_empresa", F.lit(True).alias("_known"))
    everyone = F.lit(ALL_COMPANIES).cast("long")
    listings = F.when(F.col("_known"), F.array(everyone, "id_empresa")).otherwise(F.array(everyone))
    owned = listed.join(companies, "id_empresa", "left").withColumn("id_empresa", F.explode(listings)).drop("_known")
    numbered = number_orders(cut_lineage(owned))
    page = F.ceil(F.col("n") / per_page).cast("int")
    paged = numbered.select(
        *LISTING_COLUMNS, page_count(F.col("totalItems"), per_page).alias("totalPages"), page.alias("page"),
        F.lit(per_page).alias("itemsPerPage"), "totalItems", "id_pedido", "id_empresa", F.floor((page - 1) / FOLDER_PAGES).alias("bloque"),
    )
    folders = ["id_empresa", "bloque"]
    paged.repartition(*folders).sortWithinPartitions(*folders, "page", F.desc("id_pedido")).write.partitionBy(*folders).parquet(path)
    return tables["empresas"].sparkSession.read.schema(f"{PAGE_COLUMNS}, id_empresa bigint, bloque bigint").parquet(path)


def read_page(spark: SparkSession, path: str, company_id: int = ALL_COMPANIES, page: int = 1) -> DataFrame:
    """One stored page with the columns of the listing; empty past the end. Only its own folder is read."""
    folder = f"{path}/id_empresa={company_id}/bloque={(page - 1) // FOLDER_PAGES}"
    stored = spark.read.schema(PAGE_COLUMNS)
    rows = stored.parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], PAGE_COLUMNS)
    return rows.where(F.col("page") == page).orderBy(F.desc("id_pedido")).drop("id_pedido")


def order_listing_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the pages of all listings; one row per page with its first and last order."""
    stored = store_pages(load_listing_tables(spark, sf_dir), f"{new_run_dir(spark, 'order_listing_pages')}/pages", now_utc=AS_OF_UTC)
    return stored.groupBy("id_empresa", "page").agg(
        F.max("id_pedido").alias("primer_pedido"), F.min("id_pedido").alias("ultimo_pedido"), F.count("*").cast("int").alias("filas"),
        F.first("totalPages").alias("totalPages"), F.first("totalItems").alias("totalItems"),
    )


# Reference SQL (DuckDB).
LISTING_PAGES_SQL = """
WITH visibles AS (
    SELECT id_pedido FROM plan_entregas JOIN pedidos USING (id_pedido)
    WHERE id_estado <> 3 GROUP BY id_pedido HAVING bool_or(id_estado <> 2 OR CAST(fecha AS DATE) = DATE '2025-06-30')
),
listados AS (
    SELECT p.id_pedido, p.id_empresa
    FROM pedidos p JOIN visibles USING (id_pedido) JOIN clientes_direcciones USING (id_direccion)
    JOIN clientes c ON c.id_cliente = p.id_cliente JOIN usuarios u ON u.id_usuario = p.id_usuario JOIN empresas e ON e.id_empresa = c.id_empresa
),
filas AS (
    SELECT 0 AS id_empresa, id_pedido FROM listados
    UNION ALL SELECT id_empresa, id_pedido FROM listados WHERE id_empresa IN (SELECT id_empresa FROM empresas)
),
numeradas AS (
    SELECT *, (row_number() OVER (PARTITION BY id_empresa ORDER BY id_pedido DESC) - 1) // 16 + 1 AS page,
        count(*) OVER (PARTITION BY id_empresa) AS total
    FROM filas
)
SELECT id_empresa, page, max(id_pedido) AS primer_pedido, min(id_pedido) AS ultimo_pedido, count(*) AS filas,
    (any_value(total) + 15) // 16 AS "totalPages", any_value(total) AS "totalItems"
FROM numeradas GROUP BY id_empresa, page
"""
