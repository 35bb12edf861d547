"""SQL scripts loaded back: exact round trips, and errors for text that can't be read."""

from __future__ import annotations

import pytest

from ordenia.sources import dump, snapshot
from ordenia.storage import path_exists
from test_snapshot import sample


def test_script_loads_back_exactly(spark, scratch):
    # made-up texts that look like parts of statements
    odd = ["NULL", None, "", "'); DROP TABLE x; --", "a\\'b", "(1, 2), (3", "/* no */", "\\", "ends in \\n", "tab\there", "😀" * 500]
    tables = {"muestra": sample(spark), "textos": spark.createDataFrame([(t, i % 2 == 0) for i, t in enumerate(odd)], "`un texto` string, par boolean")}
    tables["vacia"] = tables["muestra"].limit(0)
    snapshot.write_sql_script(tables, f"{scratch}/script", 200)
    loaded = dump.load_script(spark, f"{scratch}/script", list(tables), f"{scratch}/loaded")
    for name, df in tables.items():
        assert loaded[name].schema == df.schema
        assert snapshot.same_rows(loaded[name], df)


@pytest.mark.parametrize("damage", [("(1, ", "(1 "), (");", ")"), ("`id`", "`di`"), ("(1, ", "('uno', "), ("(1, ", "(1, 1, ")])
def test_damaged_statement_leaves_no_table(spark, scratch, damage):
    tables = {"bien": spark.range(3), "mal": spark.createDataFrame([(1, "x")], "id bigint, texto string")}
    snapshot.write_sql_script(tables, f"{scratch}/script", 200)
    lines = spark.read.text(f"{scratch}/script/mal/rows").collect()
    changed = [(r[0].replace(*damage),) for r in lines]
    assert changed != [tuple(r) for r in lines]
    spark.createDataFrame(changed, "value string").write.mode("overwrite").text(f"{scratch}/script/mal/rows")
    with pytest.raises(Exception, match="SnapshotError|can't hold"):
        dump.load_script(spark, f"{scratch}/script", list(tables), f"{scratch}/loaded")
    assert not path_exists(spark, f"{scratch}/loaded")
