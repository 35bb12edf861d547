"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordenia.sources.snapshot import table_digest
from ordenia.storage import cut_lineage


def _towards_least(links: DataFrame, kept) -> DataFrame:
    """Links (a, b) replaced by links of a's neighbours to the least of them and a."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a").select("a", "b", "m").where(kept)


def components(links: DataFrame) -> DataFrame:
    """nodo and componente, the least node reachable, for every node of ``links`` (a, b) that has a link to another.

    In turn, every node links its larger neighbours, and then its smaller ones,
    to the least node among them and itself, until each component is a star
    around its least node. Links never become more, and long chains shrink by
    half or more in a turn. No node's neighbours are gathered: those of a node
    with very many are joined to one row, which adaptive execution can split.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = cut_lineage(ordered.distinct()), None
    while (digest := table_digest(now)) != before:
        before = digest
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_least(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _towards_least(larger, F.lit(True))
        ends = F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        now = cut_lineage(smaller.select(F.inline(ends)).where("a <> b").distinct())
    stars = now.select(F.col("a").alias("nodo"), F.col("b").alias("componente"))
    return stars.unionByName(stars.select(F.col("componente").alias("nodo"), "componente").distinct())
