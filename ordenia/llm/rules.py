"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordenia.llm.common import let, read_rows, stored, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Each rule rejects documents whose value exceeds a cutoff; values are rates, so long texts compare with short ones.
RULES = {
    "symbols": "100 * n_symbols / n_words",
    "repeats": "100 * n_repeat_words / n_words",
    "duplicate_lines": "100 * n_dup_lines / n_lines",
    "capitals": "100 * n_capitals / word_chars",
    "exclamations": "100 * n_exclamations / n_words",
    "word_length": "word_chars / n_words",
}
#: Cutoffs tried for every rule, fixed before any label is seen.
CUTOFFS = [1, 2, 3, 5, 7, 10, 15, 20, 30, 40, 50, 60, 70, 80, 90, 100, 150, 200]
#: Sets of cutoffs that are tested, from mild to strict: each rule takes the lowest cutoff that rejects at most this
#: share of the allowed false rejections, and then goes so many cutoffs up.
LEVELS = [(3, 0.0), (2, 0.0), (1, 0.0), (0, 0.0), (0, 0.1), (0, 0.2)]


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(ws: Column) -> Column:
    """Number of words inside a 3-word window that occurs twice or more in ``ws``.

    Windows are sorted by a 64-bit hash of their words, beside which each keeps its place, so equal ones become neighbours.
    """

    def count(h: Column) -> Column:
        def window(_: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("hash"), i.alias("place"))

        def repeated(s: Column) -> Column:
            def same(v: Column, i: Column) -> Column:
                return F.coalesce(v["hash"] == F.get(s, i)["hash"], F.lit(False))

            return F.filter(s, lambda v, i: same(v, i + 1) | same(v, i - 1))

        def covered(places: Column) -> Column:
            gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

        windows = F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), window)
        return let(F.sort_array(let(F.sort_array(windows), repeated)["place"]), covered)

    return let(F.transform(ws, lambda w: F.xxhash64(w)), count)


def text_measures(docs: DataFrame) -> DataFrame:
    """``row``, with the columns of ``docs``, and beside it the counts of its whole text; all are 0 for null."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, " \t\n\x0b\x0c\r", "")
    # an array field per row keeps the split words from being computed for each use
    counts = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeats")))
    lines = let(
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0),
        lambda a: F.struct(F.size(a).cast("long").alias("n"), F.size(F.array_distinct(a)).cast("long").alias("different")),
    )
    return docs.select(
        F.struct(*docs.columns).alias("row"), F.length(bare).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"), _count(text, CAPITALS).alias("n_capitals"),
        _count(text, "!").alias("n_exclamations"), counts.alias("words"), lines.alias("lines"),
    ).select(
        "row", F.col("words.n").alias("n_words"), "word_chars", "n_symbols",
        (F.col("lines.n") - F.col("lines.different")).alias("n_dup_lines"), F.col("words.repeats").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"), "n_capitals", "n_exclamations",
    )


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from n + 9 down."""
    y = n.cast("double") + 9
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum((F.log(n.cast("double") + i) for i in range(2, 9)), F.log(n.cast("double") + 1))


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for a binomial X of n trials with chance p; 1 once k reaches the mean.

    Terms are added from k downwards, where they fall, until they no longer
    count: 12 standard deviations and 30 terms.
    """
    log_k = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(p) + (n - k) * F.log(1 - p)
    terms = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(k, F.ceil(12 * F.sqrt(n * p)) + 30)).cast("int"))
    one = F.lit(1.0)
    ratios = F.aggregate(
        terms, F.struct(one.alias("sum"), one.alias("term")),
        lambda a, j: let(
            a["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p), lambda t: F.struct((a["sum"] + t).alias("sum"), t.alias("term"))
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, one).otherwise(F.exp(log_k) * ratios)


def _rates() -> Column:
    """The rules and a document's value for each; null where it has nothing to measure."""
    values = {rule: F.expr(f"try_divide({e.replace(' / ', ', ')})").cast("double") for rule, e in RULES.items()}
    return F.array(*(F.struct(F.lit(rule).alias("rule"), value.alias("value")) for rule, value in values.items()))


def proven_cutoffs(measures: DataFrame, labels: DataFrame, false_rejection: float, risk: float) -> DataFrame:
    """stratum and ``cutoffs``, a map from rule to the cutoff chosen for that stratum.

    Half of the labelled documents propose, the other half decide. The first
    half gives each stratum a few sets of cutoffs, ever stricter (``LEVELS``).
    On the good documents of the second half an exact binomial test then asks of
    each whole set whether it rejects at most ``false_rejection`` of them. A
    stricter set rejects all that a milder one does, so sets are tested from the
    mildest on, without a correction between them. Of those that pass, the one that
    best tells bad from good in the first half wins, the milder of equals. ``risk`` bounds the chance that any stratum exceeds its share; it is
    divided between the strata (Bonferroni). A rule that catches no bad document
    of the first half is left out. A stratum with too few labels to prove anything
    gets no cutoffs: about 90 good ones must decide.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marked = stored(
        measures.join(known, "doc_id").select(
            "stratum", (F.col("quality") == 1).alias("good"), (F.xxhash64("doc_id") % 2 == 0).alias("decides"), _rates().alias("rates")
        ),
        "rule-labels",
    )
    proposing = marked.where("not decides")
    totals = proposing.groupBy("stratum").agg(F.count_if("good").alias("n_good"))
    grid = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(float(c)).alias("cutoff")) for i, c in enumerate(CUTOFFS)))
    hits = (
        proposing.select("stratum", "good", F.inline("rates")).select("stratum", "good", "rule", "value", F.inline(grid))
        .groupBy("stratum", "rule", "step").agg(
            F.count_if(F.col("good") & (F.col("value") > F.col("cutoff"))).alias("good"),
            F.count_if(~F.col("good") & (F.col("value") > F.col("cutoff"))).alias("bad"),
        )
    )
    levels = F.array(*(F.struct(F.lit(i).alias("level"), F.lit(spare).alias("spare"), F.lit(share).alias("share")) for i, (spare, share) in enumerate(LEVELS)))
    mild = F.when(F.col("good") <= F.col("share") * false_rejection * F.col("n_good"), F.col("step"))
    chosen = (
        hits.join(totals, "stratum").select("*", F.inline(levels)).groupBy("stratum", "rule", "level")
        .agg((F.min(mild) + F.first("spare")).alias("chosen"), F.max(F.when(F.col("bad") > 0, F.col("step"))).alias("useful"))
        .where("chosen <= useful").select("stratum", "rule", "level", F.get(F.array(*map(F.lit, CUTOFFS)), F.col("chosen")).alias("cutoff"))
    )
    sets = stored(
        chosen.groupBy("stratum", "level").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "rule-levels"
    )
    rejected = F.exists("rates", lambda r: F.coalesce(r["value"] > F.col("cutoffs")[r["rule"]], F.lit(False)))
    decides, good = F.col("decides"), F.col("good")
    caught = F.try_divide(F.count_if(rejected & ~decides & ~good), F.count_if(~decides & ~good))
    lost = F.try_divide(F.count_if(rejected & ~decides & good), F.count_if(~decides & good))
    tested = (
        marked.join(sets, "stratum").groupBy("stratum", "level")
        .agg(F.count_if(decides & good).alias("n"), F.count_if(rejected & decides & good).alias("k"), (caught - lost).alias("gain"))
        .join(F.broadcast(sets.agg(F.count_distinct("stratum").alias("strata"))))
        .where(F.col("n") > 0).where(binomial_tail(F.col("k"), F.col("n"), F.lit(false_rejection)) <= risk / F.col("strata"))
        .groupBy("stratum").agg(F.max_by("level", F.struct(F.col("gain"), -F.col("level"))).alias("level"))
    )
    return sets.join(tested, ["stratum", "level"]).select("stratum", "cutoffs")


def judge_documents(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.05, risk: float = 0.05) -> DataFrame:
    """Counts of every document, base_failed, and kept: no base rule and no proven cutoff rejects it.

    ``docs`` has doc_id, text and lang (the stratum; null counts as empty);
    ``labels`` has doc_id and quality (1 good). Null labels are left out, and a
    document labelled both ways counts as not good. Repeated rows are each
    judged; an empty or null text fails the base rule of 50 words.
    """
    measures = text_measures(docs.select("doc_id", "text", "lang"))
    measures = stored(measures.select("row.doc_id", F.coalesce("row.lang", F.lit("")).alias("stratum"), *measures.columns[1:]), "rule-measures")
    cutoffs = stored(proven_cutoffs(measures, labels, false_rejection, risk), "rule-cutoffs")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = [
        F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})") > F.col("cutoffs")[rule], F.lit(False)) for rule, e in RULES.items()
    ]
    broken = F.filter(F.array(*(F.when(o, F.lit(r)) for o, r in zip(over, RULES, strict=True))), lambda r: r.isNotNull())
    return (
        measures.join(cutoffs, "stratum", "left").withColumn("base_failed", failed).withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("cutoffs")
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts and whether the rules keep it."""
    judged = judge_documents(read_rows(spark, sf_dir, "documents"), read_rows(spark, sf_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum", "broken_rules"
    )
