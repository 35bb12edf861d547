"""Client sync one batch at a time: the plain reading of its rules, which the sync itself must equal."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _batch_numbered(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Ids ``start + 1 ...`` in record order within one batch.

    A batch is one payload, already held in a single row before shredding,
    so numbering its records per batch never gathers more than that row did.
    """
    w = Window.partitionBy("id_lote").orderBy("posicion")
    return df.withColumn(id_col, (F.lit(start) + F.row_number().over(w)).cast("bigint"))
