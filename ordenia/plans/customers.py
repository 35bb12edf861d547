"""Customer records: their history, duplicates folded into one, and new names looked up among known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.functions.expressions import norm_key, tokens
from ordenia.operators import fulltext
from ordenia.plans.clients import PAYLOAD_RECORDS_CTE
from ordenia.sources import payloads as pl
from ordenia.sources.tables import read_table
from ordenia.storage import cut_lineage, new_run_dir, write_version

#: What a version of a customer consists of; a change in any of these starts a new one.
VERSIONED = ["cardname", "email", "alias", "direccion_1", "codigo_postal", "ciudad", "pais", "priceList", "sellerId"]

#: Tables whose rows belong to a customer, and the column that counts them in the merge report.
OWNED = {"pedidos": "n_pedidos", "clientes_direcciones": "n_direcciones", "usuarios": "n_usuarios"}


def version_history(staged: DataFrame) -> DataFrame:
    """Versions of each customer: longest runs of records with equal values, in order of arrival.

    ``staged`` holds staged records with ``recibido``. Each key's records are
    compared hour by hour. Only one row per hour is compared across hours, so a
    customer with very many records is spread over many tasks.
    """
    key, part = ["cardcode", "id_empresa"], ["cardcode", "id_empresa", "hora"]
    records = cut_lineage(
        staged.where("cardcode is not null and id_empresa is not null").select(
            norm_key("cardcode").alias("cardcode"), "id_empresa", F.date_trunc("hour", "recibido").alias("hora"),
            F.struct("recibido", "id_lote", "posicion").alias("orden"), F.struct(*VERSIONED).alias("valores"),
        )
    )
    hours = Window.partitionBy(*key).orderBy("hora")
    inside = Window.partitionBy(*part).orderBy("orden")
    last = records.groupBy(*part).agg(F.max_by("valores", "orden").alias("ultimo"))
    previous = last.select(*part, F.lag("ultimo").over(hours).alias("anterior"))
    changed = ~F.col("valores").eqNullSafe(F.coalesce(F.lag("valores").over(inside), "anterior"))
    marked = cut_lineage(records.join(previous, part).withColumn("nueva", changed.cast("long")).drop("anterior"))

    begun = marked.groupBy(*part).agg(F.sum("nueva").alias("n"))
    before = begun.select(*part, (F.sum("n").over(hours) - F.col("n")).alias("antes"))
    versions = (
        marked.join(before, part)
        .withColumn("version", F.col("antes") + F.sum("nueva").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*key, "version")
        .agg(F.first("valores").alias("valores"), F.min("orden.recibido").alias("desde"), F.count("*").alias("registros"))
    )
    following = versions.select(*key, (F.col("version") - 1).alias("version"), F.col("desde").alias("hasta"))
    return versions.join(following, [*key, "version"], "left").select(*key, "version", "valores.*", "desde", "hasta", "registros")


def duplicates(rows: DataFrame, code: str, key: str) -> DataFrame:
    """``key`` that stays and ``fusionados``, the larger keys of the same ``code`` (normalised) and company."""
    same = rows.select(norm_key(code).alias("c"), "id_empresa", key).where("c is not null and id_empresa is not null")
    ids = same.groupBy("c", "id_empresa").agg(F.array_sort(F.collect_set(key)).alias("ids")).where(F.size("ids") > 1)
    return ids.select(F.col("ids")[0].alias(key), F.slice("ids", 2, F.size("ids") - 1).alias("fusionados"))


def merge_duplicates(tables: dict[str, DataFrame], out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the tables with duplicate customers folded into one; return them and a report.

    The customer with the smallest id stays as it is, and rows of the others
    move to it. The report has a row for each remaining customer.
    """
    kept = cut_lineage(duplicates(tables["clientes"], "cardcode", "id_cliente"))
    moved = kept.select(F.explode("fusionados").alias("id_cliente"), F.col("id_cliente").alias("_queda"))
    remaining = tables["clientes"].join(moved, "id_cliente", "left_anti").select(tables["clientes"].columns)
    written = {"clientes": write_version(remaining, f"{out_dir}/clientes")}
    report = written["clientes"].select("id_cliente").join(kept, "id_cliente", "left")
    for name, count in OWNED.items():
        rows = tables[name].join(moved, "id_cliente", "left").withColumn("id_cliente", F.coalesce("_queda", "id_cliente"))
        written[name] = write_version(rows.select(tables[name].columns), f"{out_dir}/{name}")
        report = report.join(written[name].groupBy("id_cliente").agg(F.count("*").alias(count)), "id_cliente", "left")
    none = F.array().cast("array<bigint>")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in OWNED.values()]
    return written, report.select("id_cliente", F.coalesce("fusionados", none).alias("fusionados"), *counts)


def phrase_matches(phrases: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """frase, coincidencias and the least matching key, for each of ``phrases`` (frase) that the index holds.

    ``frase`` is a list of tokens. A phrase is looked up by its rarest token, and
    only the places found are checked for the others, so that words which nearly
    every row has aren't joined with every phrase.
    """
    words = phrases.select("frase", F.posexplode("frase").alias("i", "termino"))
    held = index.groupBy("termino").agg(F.count("*").alias("n"))
    rarest = words.join(held, "termino", "left").groupBy("frase").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "i", "termino")).alias("r")
    )
    starts = (
        rarest.where("r.n > 0").select("frase", "r.i", "r.termino").join(index, "termino")
        .select("frase", key, F.explode("posiciones").alias("p"), "i").select("frase", key, (F.col("p") - F.col("i")).alias("inicio"))
    )
    expected = starts.where("inicio >= 0").select("frase", key, "inicio", F.posexplode("frase").alias("i", "termino"))
    found = expected.join(index, [key, "termino"]).where(F.array_contains("posiciones", F.col("inicio") + F.col("i")))
    whole = found.groupBy("frase", key, "inicio").agg(F.count("*").alias("n")).where(F.col("n") == F.size("frase"))
    return whole.select("frase", key).distinct().groupBy("frase").agg(F.count("*").alias("coincidencias"), F.min(key).alias(f"min_{key}"))


def look_up_new(clientes: DataFrame, latest: DataFrame, out_dir: str) -> DataFrame:
    """Records of ``latest`` that no customer has the key of, with the customers whose name contains theirs.

    Names are searched in an index that is stored first. Equal names are searched once.
    """
    index = fulltext.write_index(fulltext.single_column_index(clientes, "id_cliente", "cardname"), f"{out_dir}/index", "id_cliente")
    known = clientes.select(norm_key("cardcode").alias("_c"), F.col("id_empresa").alias("_e"))
    fresh = latest.join(known, (norm_key(latest["cardcode"]) == known["_c"]) & (latest["id_empresa"] == known["_e"]), "left_anti")
    fresh = cut_lineage(fresh.select("cardcode", "id_empresa", "cardname", tokens("cardname").alias("frase")))
    matches = phrase_matches(fresh.where(F.size("frase") > 0).select("frase").distinct(), index, "id_cliente")
    return fresh.join(matches, "frase", "left").select(
        "cardcode", "id_empresa", "cardname", F.coalesce("coincidencias", F.lit(0).cast("long")).alias("coincidencias"), "min_id_cliente"
    )


def _staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pl.shred(pl.parse_batches(read_table(spark, sf_dir, "sync_payloads")), keep_received=True)


def customer_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each customer that the sync batches held, with the time it was valid."""
    return version_history(_staged(spark, sf_dir))


def customer_duplicate_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers entered twice folded into one; new tables written."""
    tables = {name: read_table(spark, sf_dir, name) for name in ["clientes", *OWNED]}
    return merge_duplicates(tables, new_run_dir(spark, "customer_duplicate_merge"))[1]


def new_customer_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers that the sync would insert, with those of the same name that exist already."""
    latest = pl.latest_records(_staged(spark, sf_dir))
    return look_up_new(read_table(spark, sf_dir, "clientes"), latest, new_run_dir(spark, "new_customer_lookup"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---

CUSTOMER_VERSIONS_SQL = f"""
WITH {PAYLOAD_RECORDS_CTE},
keyed AS (
  SELECT lower(rtrim(cardcode)) AS k, id_empresa AS e, recibido, id_lote, posicion, ({', '.join(VERSIONED)}) AS v, {', '.join(VERSIONED)}
  FROM staged WHERE cardcode IS NOT NULL AND id_empresa IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND v IS NOT DISTINCT FROM lag(v) OVER w THEN 0 ELSE 1 END AS nueva
  FROM keyed WINDOW w AS (PARTITION BY k, e ORDER BY recibido, id_lote, posicion)
),
numbered AS (SELECT *, sum(nueva) OVER (PARTITION BY k, e ORDER BY recibido, id_lote, posicion) AS version FROM marked)
SELECT k AS cardcode, e AS id_empresa, CAST(version AS BIGINT) AS version, {', '.join(f'any_value({c}) AS {c}' for c in VERSIONED)},
       min(recibido) AS desde, lead(min(recibido)) OVER (PARTITION BY k, e ORDER BY version) AS hasta, count(*) AS registros
FROM numbered GROUP BY k, e, version
"""

MERGED_CUSTOMERS_SQL = f"""
WITH same AS (
  SELECT id_cliente, min(id_cliente) OVER (PARTITION BY lower(rtrim(cardcode)), id_empresa) AS queda FROM clientes
)
SELECT queda AS id_cliente, COALESCE(list(id_cliente ORDER BY id_cliente) FILTER (WHERE id_cliente <> queda), []) AS fusionados,
       {', '.join(f'(SELECT count(*) FROM {t} x JOIN same s ON s.id_cliente = x.id_cliente WHERE s.queda = same.queda) AS {c}' for t, c in OWNED.items())}
FROM same GROUP BY queda
"""

NEW_CUSTOMER_MATCHES_SQL = f"""
WITH {PAYLOAD_RECORDS_CTE},
latest AS (
  SELECT cardcode, id_empresa, cardname FROM staged WHERE cardcode IS NOT NULL AND id_empresa IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(rtrim(cardcode)), id_empresa ORDER BY recibido DESC, id_lote DESC, posicion DESC) = 1
),
fresh AS (
  SELECT *, ' ' || array_to_string(regexp_extract_all(lower(cardname), '[\\p{{L}}\\p{{N}}]+'), ' ') || ' ' AS frase FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM clientes c WHERE lower(rtrim(c.cardcode)) = lower(rtrim(l.cardcode)) AND c.id_empresa = l.id_empresa)
),
names AS (
  SELECT id_cliente, ' ' || array_to_string(regexp_extract_all(lower(cardname), '[\\p{{L}}\\p{{N}}]+'), ' ') || ' ' AS nombre FROM clientes
)
SELECT f.cardcode, f.id_empresa, f.cardname, count(n.id_cliente) AS coincidencias, min(n.id_cliente) AS min_id_cliente
FROM fresh f LEFT JOIN names n ON length(f.frase) > 2 AND contains(n.nombre, f.frase)
GROUP BY f.cardcode, f.id_empresa, f.cardname
"""
