"""Column expressions shared by every job.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year text, as shown in listings and parsed back for sorting.
DMY_FORMAT = "dd/MM/yyyy"
DMY_PARSE = "d/M/yyyy"

# Local business clock: the source systems run on UTC minus five hours.
LOCAL_OFFSET_HOURS = -5

# Maximal runs of Unicode letters and digits form a token.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(*cols: Column | str) -> Column:
    """String concatenation where NULL counts as empty text (never NULL)."""
    return F.concat_ws("", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def null_below(col: Column | str, k: int) -> Column:
    """Turn sentinel values below ``k`` into NULL; keep the rest."""
    c = _col(col)
    return F.when(c >= F.lit(k), c)


def wall_clock(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that shows ``value`` in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_hours(ts: Column, hours: int) -> Column:
    """Timestamp moved by a whole number of hours."""
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def local_now(now_utc: _dt.datetime | None = None, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local wall-clock time as TIMESTAMP_NTZ.

    ``now_utc`` pins the clock (tests, replays); otherwise the session clock
    is used. The result is the UTC time shifted by ``offset_hours``.
    """
    if now_utc is None:
        utc = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
    else:
        utc = wall_clock(local_datetime(now_utc, 0))
    return shift_hours(utc, offset_hours)


def local_datetime(now_utc: _dt.datetime | None, offset_hours: int = LOCAL_OFFSET_HOURS) -> _dt.datetime:
    """The local wall-clock time as a Python value, for driver-side parameters."""
    if now_utc is None:
        now_utc = _dt.datetime.now(_dt.timezone.utc)
    if now_utc.tzinfo is not None:
        now_utc = now_utc.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return now_utc + _dt.timedelta(hours=offset_hours)


def format_dmy(col: Column | str) -> Column:
    """Date or timestamp as ``dd/MM/yyyy`` text."""
    return F.date_format(_col(col), DMY_FORMAT)


def parse_dmy(col: Column | str) -> Column:
    """``d/M/yyyy`` text to DATE."""
    return F.to_date(_col(col), DMY_PARSE)


def _as_date(value: str | _dt.date | None) -> _dt.date | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            return _dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a date: {value!r} (use YYYY-MM-DD or DD/MM/YYYY)")


def date_range(col: Column | str, start: str | _dt.date | None, end: str | _dt.date | None) -> Column | None:
    """Inclusive day range on a timestamp column, or None when a bound is missing.

    Written as two plain comparisons on the bare column so Parquet can skip
    row groups with it.
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo is None or hi is None:
        return None
    c = _col(col)
    lo_ts = _dt.datetime.combine(lo, _dt.time())
    hi_ts = _dt.datetime.combine(hi + _dt.timedelta(days=1), _dt.time())
    return (c >= wall_clock(lo_ts)) & (c < wall_clock(hi_ts))


def optional_eq(col: Column | str, value) -> Column | None:
    """Equality filter where NULL or 0 means "all" (returns None then)."""
    if value is None or value == 0:
        return None
    return _col(col) == F.lit(value)


def exclude(col: Column | str, values) -> Column:
    """``col NOT IN (values)``; a NULL value is dropped as well."""
    c = _col(col)
    return c.isNotNull() & ~c.isin(list(values))


def page_count(total: Column, per_page: int) -> Column:
    """Number of pages of ``per_page`` rows needed for ``total`` rows."""
    return F.floor((total + F.lit(per_page - 1)) / F.lit(per_page)).cast("bigint")


def natural_key(col: Column | str) -> Column:
    """Sort key that orders text naturally: case-blind, numbers by value.

    Every run of digits is led by its length without leading zeros, so ``# 9``
    sorts before ``# 10`` however long the numbers are, and plain text still
    sorts alphabetically.
    """
    runs = F.regexp_extract_all(F.lower(_col(col).cast("string")), F.lit("[0-9]+|[^0-9]+"), F.lit(0))

    def by_value(run: Column) -> Column:
        number = F.regexp_replace(run, "^0+(?=[0-9])", "")
        return F.when(run.rlike("^[0-9]"), F.concat(F.lpad(F.length(number).cast("string"), 10, "0"), number)).otherwise(run)

    return F.array_join(F.transform(runs, by_value), "")


def leading_id(col: Column | str) -> Column:
    """The number at the start of a label such as ``123?type=order``."""
    return F.regexp_extract(_col(col), r"^[0-9]+", 0).try_cast("bigint")


def norm_key(col: Column | str) -> Column:
    """Text key compared case-blind and without trailing blanks."""
    return F.lower(F.rtrim(_col(col)))


def like_to_regex(term: str) -> str:
    """Translate a LIKE search term into an anchored-free Java regex.

    ``%`` is any run, ``_`` any one character and ``[...]`` a character class
    (``[^...]`` negated); everything else is literal.
    """
    out: list[str] = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            j = term.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = term[i + 1 : j]
                neg = body.startswith("^")
                if neg:
                    body = body[1:]
                parts = []
                k = 0
                while k < len(body):
                    if k + 2 < len(body) and body[k + 1] == "-":
                        parts.append(re.escape(body[k]) + "-" + re.escape(body[k + 2]))
                        k += 3
                    else:
                        parts.append(re.escape(body[k]))
                        k += 1
                out.append("[" + ("^" if neg else "") + "".join(parts) + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)" + "".join(out)


def like_contains(col: Column | str, term: str) -> Column:
    """Case-blind, accent-sensitive ``col LIKE '%term%'`` with LIKE wildcards."""
    return F.lower(_col(col)).rlike(like_to_regex(term.lower()))


def trigrams(col: Column | str) -> Column:
    """Distinct runs of three characters of a text in lower case; none for a shorter or null text."""
    text = F.lower(_col(col))
    places = F.sequence(F.lit(1), F.length(text) - 2)
    return F.when(F.length(text) >= 3, F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(3)))))


def like_trigrams(term: str) -> list[str]:
    """Runs of three characters that every text with the LIKE search term holds; wildcards break a run."""
    runs = re.split(r"%|_|\[[^\]]*\]", term.lower())
    return sorted({run[i : i + 3] for run in runs for i in range(len(run) - 2)})


def tokens(col: Column | str) -> Column:
    """Lower-cased tokens (maximal runs of letters and digits), accents kept."""
    raw = F.regexp_extract_all(_col(col), F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


def query_tokens(text: str) -> list[str]:
    """Tokens of a search word or phrase, with the same rule as ``tokens``.

    Python's ``\\w`` is wider than letters and digits, so the rule is spelled
    out: a character belongs to a token when it is alphanumeric.
    """
    out: list[str] = []
    cur: list[str] = []
    for ch in text:
        if ch.isalnum() and not ch == "_":
            cur.append(ch)
        else:
            if cur:
                out.append("".join(cur).lower())
                cur = []
    if cur:
        out.append("".join(cur).lower())
    return out
