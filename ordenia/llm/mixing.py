"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, running_total, stored, text_key, words

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken at most so many times.
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """source, source_no, source_docs, source_size and target, for sizes of documents by source.

    Targets share the size of all documents by weight. No target is above
    ``most_copies`` times its source; what that leaves over goes to the other
    sources by weight. Each of those then gets the same size per unit of weight:
    the largest that results from leaving out the sources that fill up first.
    """
    every = Window.partitionBy()
    filled = every.orderBy("per_weight", "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    left = F.sum("source_size").over(every) - (F.sum("most").over(filled) - F.col("most"))
    return (
        sizes.groupBy("source").agg(F.count("*").alias("source_docs"), F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
        .withColumn("per_weight", F.col("most") / F.col("weight"))
        .withColumn("level", left / (F.sum("weight").over(every) - F.sum("weight").over(filled) + F.col("weight")))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(every)))
        .select("source", "source_no", "source_docs", "source_size", "target")
    )


def unit_random(*columns: str, seed: int) -> Column:
    """A number between 0 and 1, both excluded, that depends on the row's values only."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12) + 0.5) / 2.0**52


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 7
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, text_key, source, size (words), source_size (words),
    target (words wanted of the source), copies and taken = copies * size.

    Every document of a source gets the whole copies that its target affords.
    The rest of the target is a sample without replacement: documents are ranked
    by random odds divided by inclusion odds (Pareto order sampling) and each is
    taken if its words still fit; one more, of the size that fits best, closes the gap.
    Inclusion odds follow length, from a quarter to four times those of a document of the source's mean
    length. The random odds depend on the row alone, so reruns agree.

    A null source is a source of its own, last in order. Null and empty texts
    have no words and add none. Repeated rows are drawn one by one.
    """
    sizes = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "source", F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most_copies), "mix-targets").withColumnRenamed("source", "_source")
    u = unit_random("doc_id", "size", seed=seed)
    mean = F.greatest(F.col("source_size") / F.col("source_docs"), F.lit(1.0))
    odds = F.greatest(F.lit(0.25), F.least(F.lit(4.0), F.col("size") / mean))
    ranked = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("rank", u / (1 - u) / odds)
        .withColumn("part", F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.sqrt("source_docs"))))
    )
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    order = [F.col("rank"), F.col("doc_id"), F.col("size")]
    placed = stored(
        running_total(ranked, ["source_no"], "part", order, F.col("size"), "before")
        .withColumn("whole", whole).withColumn("rest", F.col("target") - whole * F.col("source_size"))
        .withColumn("drawn", F.col("before") + F.col("size") <= F.col("rest"))
        .drop("rank", "source_docs"),
        "mix-ranks",
    )
    placed = _draw_on(placed)
    return (
        placed.join(_last_drawn(placed), "source_no", "left")
        .withColumn("last", F.coalesce((F.col("before") == F.col("last_before")) & (F.col("size") > 0), F.lit(False)))
        .withColumn("copies", F.least(F.col("whole") + (F.col("drawn") | F.col("last")).cast("int"), F.lit(most_copies)).cast("int"))
        .select("doc_id", "text_key", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _draw_on(placed: DataFrame) -> DataFrame:
    """Draw in rank order from the documents that still fit, until none does.

    A document that does not fit is set aside for good, since the gap only
    shrinks. ``before`` tells documents with words of one source apart.
    """
    gap = (F.first("gap") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0))).alias("gap")
    now, more = placed.withColumnRenamed("rest", "gap"), []
    while True:
        gaps = stored(now.groupBy("source_no").agg(gap), "mix-gaps")
        left = now.where("not drawn and size > 0").select("source_no", "part", "before", "size")
        left = stored(left.join(gaps, "source_no").where("size <= gap"), "mix-left")
        if left.isEmpty():
            break
        total = running_total(left, ["source_no"], "part", [F.col("before")], F.col("size"), "taken")
        now = stored(total.withColumn("drawn", F.col("taken") + F.col("size") <= F.col("gap")), "mix-more")
        more.append(now.where("drawn").select("source_no", "before", "size", F.lit(True).alias("_later")))
    if not more:
        return placed
    later = more[0]
    for each in more[1:]:
        later = later.unionByName(each)
    drawn = F.col("drawn") | F.coalesce("_later", F.lit(False))
    return stored(placed.join(later, ["source_no", "before", "size"], "left").withColumn("drawn", drawn).drop("_later"), "mix-drawn")


def _last_drawn(placed: DataFrame) -> DataFrame:
    """The document of each source that best fills what the drawn ones leave, if it brings the words nearer."""
    missing = placed.groupBy("source_no").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0))).alias("missing")
    )
    off = F.abs(F.col("missing") - F.col("size"))
    return stored(
        placed.where("not drawn and size > 0").join(stored(missing, "mix-missing"), "source_no").where(off < F.col("missing"))
        .groupBy("source_no").agg(F.min_by("before", F.struct(off, F.col("before"))).alias("last_before")),
        "mix-last",
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 5, 2, 1 in turn."""
    mix = mix_sources(read_rows(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
