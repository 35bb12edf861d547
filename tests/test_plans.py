"""Physical plans: top-k paging, pushed-down filters, no Python UDFs."""

from __future__ import annotations

from ordenia.plans import search


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_search_filters_postings_before_shuffling(spark, sf001):
    text = plan_text(search.search_word(spark, sf001))
    assert "PythonUDF" not in text
    assert "tebé" in text
