"""Test the DataFrame helpers that join results back to their input rows."""

from sensorloom.llm.frames import dedupe_by_row_key, row_key
from tests.llm.support import (
    documents,
    kept_clashing_columns,
    shuffled_joins,
    with_conflicting_columns,
)


def test_drops_duplicate_rows_before_shuffle(spark, capsys):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a")] * 50 + [(None, None)] * 50 + [(1, "b"), (2, "a")])
    )
    key = row_key("doc_id", "text")
    with shuffled_joins(spark):
        deduped_df = dedupe_by_row_key(
            docs_df, key, docs_df.filter("NOT doc_id <=> 2").select(key)
        )
        deduped_df.explain()
        rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and all(
        map(kept_clashing_columns, rows)
    )
    assert len(rows) == 3 and {row[:2] for row in rows} == {
        (1, "a"),
        (None, None),
        (1, "b"),
    }
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert "Partial" in plan.partition("Exchange")[2].splitlines()[1]
