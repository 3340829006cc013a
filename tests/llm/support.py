"""Helpers for building and checking small synthetic corpora."""

import random
from contextlib import contextmanager

from sensorloom.session import setting

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id count bytes node label bucket piece start spans found row target token key tile weight rank part
    value chunk number ids rest row_id text_hash _salt _points _cut_key""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random words that are very unlikely to occur in any other text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples, or from texts using their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *extra_names):
    """Add columns with conflicting names, each set to its own name, and a map column, which Spark cannot hash or sort."""
    literal_exprs = (
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b", *extra_names)
    )
    return df.selectExpr("*", *literal_exprs, "map('kind', 'test') AS headers")


def kept_clashing_columns(row) -> bool:
    """Return whether the default columns added by ``with_conflicting_columns`` are unchanged in a result row."""
    return all(
        row[name] == name for name in (*CONFLICTING_COLUMNS, "a.b")
    ) and row.headers == {"kind": "test"}


@contextmanager
def shuffled_joins(spark):
    """Disable automatic broadcast joins and partition coalescing so that joins are planned as for large tables."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def collect_by_id(df, id_column="doc_id") -> dict:
    """Collect rows into a dictionary keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
