"""Native column expressions: text, dates, keys, search terms and tokens."""

from ordenia.functions.expressions import (
    concat_text,
    date_range,
    exclude,
    format_dmy,
    leading_id,
    like_contains,
    like_to_regex,
    local_datetime,
    local_now,
    natural_key,
    norm_key,
    null_below,
    optional_eq,
    page_count,
    parse_dmy,
    query_tokens,
    shift_hours,
    tokens,
)

__all__ = [
    "concat_text",
    "date_range",
    "exclude",
    "format_dmy",
    "leading_id",
    "like_contains",
    "like_to_regex",
    "local_datetime",
    "local_now",
    "natural_key",
    "norm_key",
    "null_below",
    "optional_eq",
    "page_count",
    "parse_dmy",
    "query_tokens",
    "shift_hours",
    "tokens",
]
