"""Judge urls by host and path rules with a sort-merge range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.llm.common import ascii_lower, read_rows, stored

#: host, path, verdict: a rule holds for its host and all subdomains, where the path starts with the rule's.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Urls swept together; a host with more is swept in several slices, each with all rules of the host.
SLICE_ROWS = 1000
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def find_rules(urls: DataFrame, rules: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The longest fitting rule of each host and path in ``urls``: host, path, rule, rule_verdict.

    Hosts are written from the last label on (``org.example``), so that a rule
    for a host is a prefix of its subdomains; a url has one key for each such
    prefix that has rules. Under a host, a rule's path is the interval of all
    paths that start with it. Intervals of prefixes nest, so one sweep in path
    order finds the innermost: the number of open intervals is the height of a
    stack, and the last rule opened at that height lies on top.

    Host and path must differ between rows. Rules may repeat; of two verdicts
    for the same rule the later in the alphabet (block) holds.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat_ws(".", _reversed_labels(F.col("host"))).alias("key"), F.concat("host", "path").alias("rule"),
        F.col("path").cast("binary").alias("at"), "verdict", F.size(_reversed_labels(F.col("host"))).alias("labels"),
    )
    depth = rules.agg(F.coalesce(F.max("labels"), F.lit(0))).first()[0]
    labels = _reversed_labels(F.col("host"))
    keys = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, depth)))), lambda n: F.concat_ws(".", F.slice("labels", 1, n)))
    points = stored(
        urls.where("host != ''").withColumn("labels", labels).select("host", "path", F.explode(keys).alias("key"))
        .join(rules.select("key").distinct(), "key", "left_semi"),
        "url-keys",
    )
    slices = (
        points.groupBy("key").count().join(rules.groupBy("key").agg(F.count("*").alias("rules")), "key")
        .select("key", F.ceil(F.col("count") / F.greatest("rules", F.lit(slice_rows))).alias("slices"))
    )
    slices = stored(slices, "url-slices")
    nothing = F.lit(None).cast("string")
    opened = rules.join(slices, "key").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    # 0xFF occurs in no UTF-8 text, so the end sorts after every path that starts with the rule's
    edges = F.inline(F.array(
        F.struct(F.col("at"), F.lit(1).alias("step")),
        F.struct(F.concat("at", F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step")),
    ))
    events = opened.select("key", "slice", "rule", "verdict", nothing.alias("host"), nothing.alias("path"), edges).unionByName(
        points.join(slices, "key").select(
            "key", F.pmod(F.xxhash64("host", "path"), F.col("slices")).alias("slice"), nothing.alias("rule"),
            nothing.alias("verdict"), "host", "path", F.col("path").cast("binary").alias("at"), F.lit(0).alias("step"),
        )
    )
    so_far = (Window.unboundedPreceding, Window.currentRow)
    order = [F.col("at"), F.abs("step").desc()]
    sweep = Window.partitionBy("key", "slice").orderBy(*order).rowsBetween(*so_far)
    level = Window.partitionBy("key", "slice", "height").orderBy(*order).rowsBetween(*so_far)
    top = F.last(F.when(F.col("step") == 1, F.struct("rule", "verdict")), ignorenulls=True).over(level)
    return (
        events.withColumn("height", F.sum("step").over(sweep)).withColumn("top", top)
        .where("step = 0 and height > 0")
        .groupBy("host", "path").agg(F.max_by("top", F.struct(F.length("top.rule"), "top.rule")).alias("top"))
        .select("host", "path", "top.rule", F.col("top.verdict").alias("rule_verdict"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. The longest fitting rule decides, and
    ``otherwise`` where none fits. Host and path are empty for a null url and
    one without ``://``, which no rule fits. Repeated rows are each judged.
    """
    url = F.coalesce("url", F.lit(""))
    parsed = stored(
        pages.select("page_id", ascii_lower(F.regexp_extract(url, URL, 1)).alias("host"), F.regexp_extract(url, URL, 2).alias("path")),
        "url-parts",
    )
    found = find_rules(parsed.select("host", "path").distinct(), rules)
    return parsed.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every crawled page with the rule that fits its url and whether it may be used."""
    rows = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in CRAWL_RULES))
    return judge_urls(read_rows(spark, sf_dir, "pages"), spark.range(1).select(F.inline(rows)))
