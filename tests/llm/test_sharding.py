"""Tests for Hilbert curve properties and shard assignment invariants."""

from collections import defaultdict
from itertools import pairwise, product
from zlib import crc32

import pytest

from sensorloom.llm import jobs
from sensorloom.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.llm.support import (
    collect_by_id,
    kept_clashing_columns,
    with_conflicting_columns,
)


def validate_and_group_shards(rows) -> list[list]:
    """Group rows by shard, asserting that slots are contiguous and shards are in Hilbert curve order."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))
    return list(shards.values())


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{i}" for i in range(n_axes)]
    grid = product(range(2**bits), repeat=n_axes)
    cells_df = spark.createDataFrame(
        [(*cell, list(cell)) for cell in grid], [*axes, "cell"]
    )
    path = sorted(
        (row.place, row.cell)
        for row in with_hilbert_index(cells_df, axes, bits, "place").collect()
    )
    assert [index for index, _ in path] == list(range(2 ** (bits * n_axes)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def test_shard_documents_distributes_all_documents_evenly(spark, data_dir, table):
    rows_by_id = collect_by_id(jobs.shard_documents(spark, data_dir))
    for doc in table("documents"):
        text_bytes = doc["text"].encode()
        assert rows_by_id[doc["doc_id"]][1:4] == (
            len(text_bytes) + 8,
            crc32(text_bytes),
            "rows",
        )
    sizes = [len(shard) for shard in validate_and_group_shards(rows_by_id.values())]
    assert {row.shard for row in rows_by_id.values()} == set(range(24)) and max(
        sizes
    ) - min(sizes) <= 1


def test_filter_on_either_dimension_prunes_most_shards(spark, folder):
    grid_df = spark.range(4096).selectExpr(
        "pow(id % 64, 3) AS skewed", "format_string('k%02d', id DIV 64) AS name"
    )
    write_shards(assign_shards(grid_df, ["skewed", "name"], 16), f"{folder}/shards")
    bounds = shard_bounds(
        spark.read.parquet(f"{folder}/shards"), ["skewed", "name"]
    ).collect()
    assert [shard.n_rows for shard in bounds] == [256] * 16
    assert sum(shard.min_skewed <= 1000 <= shard.max_skewed for shard in bounds) == 4
    assert sum(shard.min_name <= "k40" <= shard.max_name for shard in bounds) == 4


def test_weighted_shards_stay_balanced_with_nulls_and_skew(spark):
    rows = [(None, None)] * 5 + [("same", 10)] * 300 + [(f"k{i}", i) for i in range(60)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "kind string, size bigint"), "shard"
    )
    actual = assign_shards(df, ["kind", "size"], 7, weight="size").collect()
    weights = [
        sum(max(row.size or 1, 1) for row in shard)
        for shard in validate_and_group_shards(actual)
    ]
    assert len(actual) == len(rows) and all(map(kept_clashing_columns, actual))
    assert len(weights) == 7 and all(
        abs(weight - sum(weights) / 7) < 59 for weight in weights
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    assert [
        len(shard)
        for shard in validate_and_group_shards(
            assign_shards(spark.range(n_rows), ["id"], 24).collect()
        )
    ] == [1] * n_rows
