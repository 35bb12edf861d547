"""Declared schemas of the business tables and a reader that enforces them.

Reading with a declared schema keeps jobs independent of whatever a writer
happened to infer, and lets the reader fail early (on Parquet footers only)
when a table drifts from its declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "empresas": _schema(("id_empresa", L), ("prefijo", S), ("nombre", S), ("alta", TS)),
    "almacen": _schema(("id_almacen", L), ("clave_sap", S), ("id_empresa", L), ("nombre", S)),
    "clientes": _schema(
        ("id_cliente", L), ("cardcode", S), ("id_empresa", L), ("cardname", S), ("email", S),
        ("alias", S), ("direccion_1", S), ("codigo_postal", S), ("ciudad", S), ("pais", S),
        ("id_lista_precio_sap", I), ("id_vendedor_sap", I), ("indice_busqueda", S),
    ),
    "clientes_direcciones": _schema(("id_direccion", L), ("id_cliente", L), ("direccion", S), ("project", S)),
    "usuarios": _schema(
        ("id_usuario", L), ("usuario", S), ("nombre", S), ("password", S), ("vigencia_password", TS),
        ("activo", I), ("id_perfil", I), ("id_tipo_usuario", I), ("id_empresa", L), ("id_cliente", L),
    ),
    "usuarios_almacen": _schema(("id_usuario", L), ("id_almacen", L)),
    "pedidos": _schema(
        ("id_pedido", L), ("id_empresa", L), ("id_cliente", L), ("id_usuario", L), ("id_direccion", L),
        ("id_almacen", L), ("fecha", TS), ("num_pedido", S),
    ),
    "plan_entregas": _schema(("id_plan_entrega", L), ("id_pedido", L), ("id_estado", I), ("fecha_programada", TS)),
    "pedidos_sap": _schema(
        ("id_pedido", L), ("id_empresa", L), ("id_cliente", L), ("id_usuario", L), ("id_direccion", L),
        ("id_almacen", L), ("fecha", TS), ("num_pedido", S), ("extraido", TS),
    ),
    "sync_payloads": _schema(("id_lote", L), ("recibido", TS), ("origen", S), ("data", S)),
    "indice_cambios": _schema(
        ("id_cliente", L), ("seq", L), ("accion", S), ("cardname", S), ("alias", S),
        ("indice_busqueda", S), ("registrado", TS),
    ),
}

# The eleven tables of the ordering system, in dependency order.
ALL_TABLES = list(SCHEMAS)

# Error log written by the client sync.
ERROR_LOG_SCHEMA = _schema(("message", S), ("timestamp", TS))


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declaration."""


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless names and types agree (nullability aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"table {name}: stored columns {got} differ from declared {want}")


# Tables whose stored schema was already checked: (path, size, modification time).
_CHECKED: set[tuple[str, int, int]] = set()


def _file_version(spark: SparkSession, path: str) -> tuple[str, int, int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (path, int(status.getLen()), int(status.getModificationTime()))


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read a declared table from ``base``; with ``check``, verify its schema first.

    The check reads only Parquet metadata, and only once per version of the
    file (path, size, modification time), so repeated calls such as listing
    pages do not pay for it again. Tables without a declaration are read
    with their stored schema.
    """
    path = table_path(base, name)
    declared = SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        version = _file_version(spark, path)
        if version not in _CHECKED:
            check_schema(name, spark.read.parquet(path).schema, declared)
            _CHECKED.add(version)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, base: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several declared tables; all file listings are taken up front."""
    return {n: read_table(spark, base, n) for n in (names or ALL_TABLES)}
