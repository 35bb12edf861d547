"""Find credentials in texts, and link the parts of those that only make sense together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.llm.common import let, read_rows, stored, text_key

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that count wherever they stand, in the order in which they are listed.
STRONG = {
    "assign": (ASSIGN, lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda found: F.length(found) >= 16),
    "hex": (r"[0-9a-f]{32,}", lambda found: F.lit(True)),
}
#: Kinds that count only beside a complementary part: a bare 40-character key, and an address to use it at.
WEAK = {
    "key": (r"(?<![A-Za-z0-9/+])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", lambda found: F.lit(True)),
    "endpoint": (
        r"""(?:https?|ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+"""
        r"|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.])",
        lambda found: F.lit(True),
    ),
}
KINDS = [*STRONG, *WEAK]
#: Characters between two parts of one credential, at most.
SCOPE = 300


def _matches(text: Column, kind: str, pattern: str, counts) -> Column:
    """Matches in order, each with the characters since the match before it."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(gaps, lambda g: F.transform(found, lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.length(F.get(g, i)).cast("long").alias("gap"),
        F.length(m).cast("long").alias("chars"), counts(m).alias("counts"),
    )))


def _candidates(text: Column) -> Column:
    """All matches of all kinds; weak kinds only in texts that hold a strong part."""
    none = F.array().cast("array<struct<kind:int,i:int,gap:bigint,chars:bigint,counts:boolean>>")
    strong = F.concat(*(
        F.when(text.rlike(p), _matches(text, kind, p, counts)).otherwise(none) for kind, (p, counts) in STRONG.items()
    ))
    weak = F.concat(*(_matches(text, kind, p, counts) for kind, (p, counts) in WEAK.items()))
    return let(strong, lambda s: F.when(F.exists(s, lambda m: m["counts"]), F.concat(s, weak)).otherwise(none))


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Keep strong spans, and weak ones with a complementary part in scope.

    ``spans`` has key (a text), kind, start and end. A bare key needs an access
    identifier; an address needs an access identifier or a secret. For each
    span the nearest such part before and after it is found in one sweep over
    its text, so that no pairs are formed. A bare key inside a strong span is
    part of that one and isn't reported again.
    """
    at = lambda *kinds: F.col("kind").isin([KINDS.index(k) for k in kinds])
    back = Window.partitionBy("key").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("key").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)

    def near(part: Column) -> Column:
        before = F.max(F.when(part, F.col("end"))).over(back) >= F.col("start") - scope
        after = F.min(F.when(part, F.col("start"))).over(ahead) <= F.col("end") + scope
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    inside = F.coalesce(F.max(F.when(at(*STRONG), F.col("end"))).over(back) > F.col("start"), F.lit(False))
    linked = at(*STRONG) | (at("key") & near(at("access")) & ~inside) | (at("endpoint") & near(at(*STRONG)))
    return spans.withColumn("linked", linked).where("linked").drop("linked")


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id, text_key and ``found`` for each row of ``docs`` (doc_id, text).

    ``found`` lists the spans (start, kind, end; code points, end exclusive) by
    start, then kind as listed in ``KINDS``. It is empty for null and empty
    texts. Equal texts are scanned for links once, and repeated rows each return
    a row.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select("doc_id", text_key(F.col("text")).alias("key"), _candidates(text).alias("matches")), "secret-matches")
    in_kind = Window.partitionBy("key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        scanned.where(F.size("matches") > 0).dropDuplicates(["key"]).select("key", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(in_kind))
        .where("counts").select("key", "kind", (F.col("end") - F.col("chars")).alias("start"), "end")
    )
    found = link_parts(spans, scope).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return scanned.select("doc_id", "key").join(found, "key", "left").select(
        "doc_id", F.col("key").alias("text_key"), F.coalesce("found", none).alias("found")
    )


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` finds in ``text`` replaced by ``mark``.

    Spans that overlap are replaced by one mark. ``n_chars`` follows the new text
    where the table has it.
    """
    found = scan_secrets(docs).where(F.size("found") > 0).groupBy("text_key").agg(F.first("found").alias("_found"))
    found = stored(found, "secret-texts").withColumnRenamed("text_key", "_key")
    text = F.col("text")

    def hide(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(
            span["start"] >= done["at"], F.struct(F.concat(done["out"], kept, F.lit(mark)).alias("out"), span["end"].alias("at"))
        ).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], span["end"]).alias("at")))

    masked = F.aggregate(
        "_found", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")), hide,
        lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))),
    )
    out = docs.join(found, text_key(text) == F.col("_key"), "left").withColumn("text", F.when(F.col("_found").isNull(), text).otherwise(masked))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_found").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(docs.columns)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials of every document, as counts by kind and as spans."""
    found = scan_secrets(read_rows(spark, sf_dir, "documents"))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    strong = F.filter("found", lambda s: s["kind"] < len(STRONG))
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
    )
