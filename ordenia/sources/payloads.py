"""Client-sync batches: JSON text shredded into typed staged rows.

A batch row carries a JSON array of flat customer objects. Parsing uses an
all-text map per object, so numbers and quoted numbers read alike, keys are
matched exactly (case-sensitive) and unknown keys are simply ignored. All of
the work per batch is done with array expressions inside the row, so neither
validation nor shredding needs a shuffle.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordenia.functions.expressions import norm_key


@dataclass(frozen=True)
class StagedField:
    """One staged column: where it comes from in the JSON and how it is typed."""

    column: str
    path: str
    kind: str  # "text" or "int"
    width: int | None = None


# The staged client columns: name, JSON key, type and declared text width.
STAGED_FIELDS: tuple[StagedField, ...] = (
    StagedField("cardcode", "cardcode", "text", 60),
    StagedField("cardname", "cardname", "text", 255),
    StagedField("nombre", "name", "text", 255),
    StagedField("usuario", "username", "text", 120),
    StagedField("password", "password", "text", 255),
    StagedField("email", "email", "text", None),
    StagedField("alias", "alias", "text", 255),
    StagedField("direccion_1", "address", "text", 255),
    StagedField("codigo_postal", "zipcode", "text", 15),
    StagedField("ciudad", "city", "text", 255),
    StagedField("pais", "country", "text", 255),
    StagedField("id_empresa", "companyId", "int"),
    StagedField("priceList", "priceList", "int"),
    StagedField("sellerId", "sellerId", "int"),
    StagedField("warehouseCode", "warehouseCode", "text", 50),
)

STAGED_COLUMNS = [f.column for f in STAGED_FIELDS]
EXPECTED_KEYS = [f.path for f in STAGED_FIELDS]

_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _int_value(raw: Column) -> Column:
    """Integer from JSON integer text or a string holding one; else NULL."""
    return F.when(raw.rlike(_INT_TEXT), raw.try_cast("int"))


def _int_ok(raw: Column) -> Column:
    return raw.isNull() | _int_value(raw).isNotNull()


def _record_ok(o: Column, fields: tuple[StagedField, ...]) -> Column:
    cond = F.lit(True)
    for f in fields:
        if f.kind == "int":
            cond = cond & _int_ok(o[f.path])
    return o.isNull() | cond


def parse_batches(payloads: DataFrame, fields: tuple[StagedField, ...] = STAGED_FIELDS) -> DataFrame:
    """One row per distinct batch with its parsed objects and validity.

    Columns: id_lote, recibido, origen, data, objetos (array of maps or NULL),
    valido. A batch is valid when ``data`` is NULL, or when it is a JSON
    array of objects whose integer paths all hold integers. Batches sent
    twice are exact copies, so one of each is kept.
    """
    batches = payloads.dropDuplicates(["id_lote"])
    # inside an object, text after the array makes the whole invalid or adds a key
    wrapped = F.concat(F.lit('{"d":'), F.col("data"), F.lit("}"))
    schema = T.StructType([T.StructField("d", _OBJECTS), T.StructField("_bad", T.StringType())])
    read = F.from_json(wrapped, schema, {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"})
    whole = F.col("data").rlike(r"^\s*\[") & read["_bad"].isNull() & (F.size(F.json_object_keys(wrapped)) == 1)
    # inside an array, a brace that would close the object above is an error, and so is text after it
    whole = whole & (F.json_array_length(F.concat(F.lit("["), F.col("data"), F.lit("]"))) == 1)
    objs = F.when(whole, read["d"])

    parsed = batches.select("id_lote", "recibido", "origen", "data", objs.alias("objetos"))
    valid = F.col("data").isNull() | (
        F.col("objetos").isNotNull() & F.forall(F.col("objetos"), lambda o: _record_ok(o, fields))
    )
    return parsed.withColumn("valido", valid)


def _raw_records(parsed: DataFrame, fields: tuple[StagedField, ...]) -> DataFrame:
    """Records of valid batches with uncut text: one row per array element."""
    rows = parsed.where(F.col("valido") & F.col("objetos").isNotNull()).select(
        "id_lote", "recibido", F.posexplode("objetos").alias("posicion", "o")
    )
    cols = [F.col("id_lote"), F.col("recibido"), F.col("posicion").cast("int").alias("posicion")]
    for f in fields:
        raw = F.col("o")[f.path]
        cols.append((_int_value(raw) if f.kind == "int" else raw).alias(f.column))
    return rows.select(*cols)


def shred(parsed: DataFrame, fields: tuple[StagedField, ...] = STAGED_FIELDS, keep_received: bool = False) -> DataFrame:
    """Typed staged rows of every valid batch, text cut to its declared width.

    Columns: id_lote, posicion, then the staged columns (``recibido`` too with
    ``keep_received``). NULL data gives no rows.
    """
    raw = _raw_records(parsed, fields)
    cols = [F.col("id_lote"), F.col("posicion")]
    if keep_received:
        cols.append(F.col("recibido"))
    for f in fields:
        c = F.col(f.column)
        if f.kind == "text" and f.width is not None:
            c = F.substring(c, 1, f.width)
        cols.append(c.alias(f.column))
    return raw.select(*cols)


def _complete_objects(data: str) -> str:
    """A JSON array of the objects of ``data``'s array that end before its first fault; null in place of other values."""
    found, at, more = [], re.compile(r"[ \t\n\r]*\[[ \t\n\r]*").match(data), re.compile(r"[ \t\n\r]*,[ \t\n\r]*")
    reader = json.JSONDecoder(parse_constant=int)  # raises an error for NaN and Infinity, which JSON lacks
    while at:
        try:
            value, end = reader.raw_decode(data, at.end())
        except (ValueError, RecursionError):
            break
        found.append(data[at.end() : end] if isinstance(value, dict) else "null")
        at = more.match(data, end)
    return f"[{','.join(found)}]"


def salvage(parsed: DataFrame, fields: tuple[StagedField, ...] = STAGED_FIELDS) -> DataFrame:
    """Staged rows, with ``recibido``, of all batches, and of those that don't parse as far as they can be read.

    Records with a non-integer at an integer path are left out, not their
    batch. ``posicion`` counts them.
    """
    faulty = F.col("data").isNotNull() & F.col("objetos").isNull()
    whole = F.udf(_complete_objects, "string", useArrow=True)("data").alias("data")
    again = parse_batches(parsed.where(faulty).select("id_lote", "recibido", "origen", whole), fields)
    kept = F.transform("objetos", lambda o: F.when(_record_ok(o, fields), o))
    every = parsed.where(~faulty).unionByName(again).withColumn("objetos", kept).withColumn("valido", F.lit(True))
    return shred(every, fields, keep_received=True)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Batches that cannot be applied, with the reason, kept for inspection."""
    reason = F.when(F.col("objetos").isNull(), F.lit("data is not a JSON array of objects")).otherwise(
        F.lit("non-integer value at an integer path")
    )
    return parsed.where(~F.col("valido")).select("id_lote", "recibido", "origen", "data", reason.alias("motivo"))


def batch_check(parsed: DataFrame) -> DataFrame:
    """Per batch: validity, record count, repeated customer keys, keyless records.

    Repeats are records beyond the first sharing (cardcode case-blind and
    without trailing blanks, integer companyId) within one batch; records
    missing either part are counted as keyless instead.
    """
    keys = F.transform(
        F.col("objetos"),
        lambda o: F.struct(norm_key(o["cardcode"]).alias("c"), _int_value(o["companyId"]).alias("e")),
    )
    keyed = F.filter(keys, lambda k: k["c"].isNotNull() & k["e"].isNotNull())
    n = F.size(F.col("objetos")).cast("bigint")
    n_keyed = F.size(keyed).cast("bigint")
    has = F.col("valido") & F.col("objetos").isNotNull()
    null_data = F.col("valido") & F.col("data").isNull()
    return parsed.select(
        "id_lote",
        "recibido",
        "valido",
        F.when(has, n).when(null_data, F.lit(0).cast("bigint")).alias("registros"),
        F.when(has, n_keyed - F.size(F.array_distinct(keyed)).cast("bigint"))
        .when(null_data, F.lit(0).cast("bigint"))
        .alias("repetidos"),
        F.when(has, n - n_keyed).when(null_data, F.lit(0).cast("bigint")).alias("sin_clave"),
    )


def width_violations(parsed: DataFrame, fields: tuple[StagedField, ...] = STAGED_FIELDS) -> DataFrame:
    """One row per record and text field longer than its declared width."""
    raw = _raw_records(parsed, fields)
    checks = [
        F.struct(
            F.lit(f.column).alias("campo"),
            F.length(F.col(f.column)).cast("int").alias("largo"),
            F.lit(f.width).cast("int").alias("ancho"),
        )
        for f in fields
        if f.kind == "text" and f.width is not None
    ]
    over = F.filter(F.array(*checks), lambda s: s["largo"] > s["ancho"])
    return raw.select("id_lote", "posicion", F.explode(over).alias("v")).select(
        "id_lote", "posicion", "v.campo", "v.largo", "v.ancho"
    )


def key_profile(parsed: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Per top-level key name: objects holding it, batches holding it, expected or not."""
    expected = EXPECTED_KEYS if expected is None else expected
    objs = parsed.where(F.col("valido") & F.col("objetos").isNotNull()).select(
        "id_lote", F.explode("objetos").alias("o")
    )
    keys = objs.where(F.col("o").isNotNull()).select("id_lote", F.explode(F.array_distinct(F.map_keys("o"))).alias("clave"))
    per_batch = keys.groupBy("clave", "id_lote").agg(F.count(F.lit(1)).alias("n"))
    return per_batch.groupBy("clave").agg(
        F.sum("n").cast("bigint").alias("registros"),
        F.count(F.lit(1)).cast("bigint").alias("lotes"),
    ).withColumn("esperado", F.col("clave").isin(expected))


def latest_per_key(rows: DataFrame, key: list[Column], order: list[str], keep: list[str]) -> DataFrame:
    """Last row per key by ``order`` (ascending), as a skew-safe aggregate.

    ``max_by`` over a struct combines map-side, so a hot key is reduced in
    every task before the shuffle instead of being sorted in one task.
    """
    keyed = rows.select(*[k.alias(f"_k{i}") for i, k in enumerate(key)], *keep, *[c for c in order if c not in keep])
    packed = F.struct(*[F.col(c) for c in keep]).alias("_row")
    rank = F.struct(*[F.col(c) for c in order])
    grouped = keyed.groupBy(*[f"_k{i}" for i in range(len(key))]).agg(F.max_by(packed, rank).alias("_row"))
    return grouped.select("_row.*")


def latest_records(staged: DataFrame) -> DataFrame:
    """Latest staged record per customer key (cardcode normalised, id_empresa).

    ``staged`` must carry ``recibido``. Records missing either key part are
    dropped. Ordering is by arrival time, batch id, then position.
    """
    keep = ["id_lote", "posicion", *STAGED_COLUMNS]
    usable = staged.where(F.col("cardcode").isNotNull() & F.col("id_empresa").isNotNull())
    return latest_per_key(
        usable,
        [norm_key("cardcode"), F.col("id_empresa")],
        ["recibido", "id_lote", "posicion"],
        keep,
    )
