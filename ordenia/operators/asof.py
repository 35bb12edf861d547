"""As-of lookups without sending a hot key to one task.

For every probe row, find the nearest event row of the same key before (or
after) the probe's position. A plain window partitioned by the key puts all
rows of a key in one task. Here the key is split by a time bucket. A window
per (key, bucket) answers probes whose nearest event is in their own bucket,
and a second window over one summary row per (key, bucket) carries the
nearest event across buckets. The second window holds one row per bucket,
not per event, so a key with a third of all rows stays spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_pos: str,
    event_pos: str,
    value: str,
    bucket: Column,
    direction: str = "before",
    inclusive: bool = False,
    out: str = "_asof",
) -> DataFrame:
    """``probes`` with ``out`` = struct(pos, value) of the nearest event, or NULL.

    ``direction`` 'before' finds the latest event at a position below the
    probe's (at or below with ``inclusive``); 'after' finds the earliest
    event above it (at or above with ``inclusive``). ``bucket`` is an
    expression over the column ``_p`` (the position) that is monotone in it,
    such as its hour.
    """
    before = direction == "before"
    p_cols = probes.columns
    vtype = events.schema[value].dataType
    ptype = events.schema[event_pos].dataType
    probe_rows = probes.select(
        F.struct(*[F.col(c) for c in p_cols]).alias("_probe"),
        *[F.col(k) for k in keys],
        F.col(probe_pos).alias("_p"),
        F.lit(None).cast(vtype).alias("_v"),
        F.lit(1 if inclusive else 0).alias("_tie"),
    )
    event_rows = events.select(
        F.lit(None).cast(probe_rows.schema["_probe"].dataType).alias("_probe"),
        *[F.col(k) for k in keys],
        F.col(event_pos).cast(ptype).alias("_p"),
        F.col(value).alias("_v"),
        F.lit(0 if inclusive else 1).alias("_tie"),
    )
    rows = probe_rows.unionByName(event_rows).withColumn("_b", bucket)
    order = [F.col("_p").asc() if before else F.col("_p").desc(), F.col("_tie").asc()]
    local_w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_event = F.col("_probe").isNull()
    hit = F.when(is_event, F.struct(F.col("_p").alias("pos"), F.col("_v").alias("value")))
    local = rows.select("*", F.last(hit, ignorenulls=True).over(local_w).alias("_local"))

    pick = F.max_by if before else F.min_by
    summary = (
        rows.where(is_event)
        .groupBy(*keys, "_b")
        .agg(pick(F.struct(F.col("_p").alias("pos"), F.col("_v").alias("value")), F.col("_p")).alias("_s"))
    )
    probe_buckets = rows.where(~is_event).select(*keys, "_b").distinct()
    buckets = probe_buckets.join(summary, [*keys, "_b"], "full_outer")
    carry_w = Window.partitionBy(*keys).orderBy(F.col("_b").asc() if before else F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = buckets.select(*keys, "_b", F.last("_s", ignorenulls=True).over(carry_w).alias("_carry"))
    found = local.where(~is_event).join(carried, [*keys, "_b"], "left")
    return found.select("_probe.*", F.coalesce(F.col("_local"), F.col("_carry")).alias(out))


def total_until(probes: DataFrame, events: DataFrame, keys: Sequence[str], pos: str, amount: str, bucket: Column, out: str) -> DataFrame:
    """``probes`` with ``out``: the sum of ``amount`` over events of the same key at or before the probe's ``pos``.

    Events at one position are summed before the shuffle. As in ``asof``, each
    bucket is summed by itself and the sums of earlier buckets are added.
    """
    at = events.groupBy(*keys, F.col(pos).alias("_p")).agg(F.sum(amount).alias("_v"))
    asked = probes.select(*keys, F.col(pos).alias("_p"), F.struct(*probes.columns).alias("_probe"))
    rows = asked.unionByName(at, allowMissingColumns=True).withColumn("_b", bucket)
    inside = Window.partitionBy(*keys, "_b").orderBy("_p").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_b").agg(F.sum("_v").alias("_sum")).select(*keys, "_b", F.sum("_sum").over(earlier).alias("_before"))
    found = rows.withColumn("_inside", F.sum("_v").over(inside)).where("_probe is not null").join(sums, [*keys, "_b"])
    return found.select("_probe.*", (F.coalesce("_inside", F.lit(0)) + F.coalesce("_before", F.lit(0))).alias(out))


def hour_of(pos_field: str = "recibido") -> Column:
    """Bucket of a batch-order position: the hour of its arrival time."""
    return F.date_trunc("hour", F.col(f"_p.{pos_field}"))
