"""Hilbert curve sharding, implemented using only DataFrame functions.

Rows that are close on the curve are close in every dimension. Each contiguous range of the curve therefore has a
small bounding box of metadata values, so a filter on any dimension can skip most files using min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.sql import expr_columns, named
from sensorloom.llm.frames import (
    Materialiser,
    temp_column_name,
    materialise,
    with_struct_fields,
    workspace,
)


def _with_global_rank(
    df: DataFrame, order: Sequence[str], store: Materialiser
) -> DataFrame:
    """Add the zero-based ``rank`` in a strict order, the preceding rows' ``weight`` as ``before``, and the ``total``.

    Range partitions are summed independently. Only one row per range goes to a single partition and is broadcast back.
    """
    partitioned = store(
        df.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("part").agg(
        *named(n="count(*)", mass="sum(weight)")
    )
    offsets = named(
        rank="sum(n) OVER (ORDER BY part) - n",
        before="sum(mass) OVER (ORDER BY part) - mass",
        total="sum(mass) OVER ()",
    )
    window = (
        f"OVER (PARTITION BY part ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = expr_columns(
        rank=f"rank + count(*) {window} - 1",
        before=f"before + sum(weight) {window} - weight",
    )
    return partitioned.join(
        F.broadcast(partition_totals.select("part", *offsets)), "part"
    ).withColumns(running_totals)


def _quantile_boundaries(
    df: DataFrame, axis: str, n_cells: int, store: Materialiser
) -> DataFrame:
    """Return a single row with the lower bound of each equal-frequency cell except the first."""
    counts = (
        df.filter(f"{axis} IS NOT NULL")
        .groupBy(*named(value=axis))
        .agg(*named(weight="count(*)"))
    )
    first_cell = f"(before * {n_cells} + total - 1) DIV total"
    last_cell = f"((before + weight) * {n_cells} - 1) DIV total"
    boundaries = _with_global_rank(counts, ["value"], store).filter(
        f"{first_cell} <= {last_cell}"
    )
    cell_starts = boundaries.selectExpr(
        "value", f"explode(sequence({first_cell}, {last_cell})) AS cell"
    ).filter("cell > 0")
    return store(cell_starts.agg(*named(cuts="sort_array(collect_list(value))")))


def _cell_index_expr(axis: str, bits: int) -> str:
    """Build a SQL binary search that counts the boundaries at or below the axis value. Nulls map to cell 0."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(bits)))
    step_expr = f"if(get(cuts_{axis}, cell + step - 1) <= {axis}, cell + step, cell)"
    return f"bigint(aggregate(array({steps}), 0, (cell, step) -> {step_expr}))"


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_column: str
) -> DataFrame:
    """Replace columns of ``bits``-bit cell coordinates with their Hilbert index (Skilling, AIP 707, 2004)."""
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            is_set = F.col(axis).bitwiseAND(1 << bit) != 0
            swap_mask = F.when(is_set, 0).otherwise(
                F.col(first_axis).bitwiseXOR(F.col(axis)).bitwiseAND(lower_bits)
            )
            updated_first = F.col(first_axis).bitwiseXOR(
                F.when(is_set, lower_bits).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: F.col(axis).bitwiseXOR(swap_mask), first_axis: updated_first}
            )
    interleaved = (
        f"shiftleft(shiftright({axis}, {bit}) & 1, {bit * len(axes) + offset})"
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn(output_column, F.expr(" | ".join(interleaved))).drop(*axes)
    # The interleaved bits are the index in Gray code, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_column,
            F.col(output_column).bitwiseXOR(F.shiftright(output_column, shift)),
        )
    return df


def _map_to_hilbert_curve(
    df: DataFrame, axes: Sequence[str], bits: int, store: Materialiser
) -> DataFrame:
    """Replace the axis columns with the ``curve_index`` of each row's quantile cell."""
    boundaries = {
        f"cuts_{axis}": _quantile_boundaries(df, axis, 1 << bits, store).scalar()
        for axis in axes
    }
    cells = df.withColumns(boundaries).withColumns(
        expr_columns(**{axis: _cell_index_expr(axis, bits) for axis in axes})
    )
    return with_hilbert_index(cells.drop(*boundaries), axes, bits, "curve_index")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    weight: str | None = None,
    tie_breakers: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    Each dimension, of any orderable type, is binned into ``2 ** bits`` cells using exact quantiles over all rows.
    Shards are contiguous ranges of the curve. Their row counts differ by at most one or, with a ``weight`` column,
    their weights differ from the mean by less than the largest row weight. Weights that are null or below 1 count as 1.
    Only the specified columns go through the sort; the others are joined back at the end.

    Nulls map to the first cell. Rows within a cell are ordered by the tie breakers, and remaining ties are broken
    arbitrarily. Duplicate rows each get their own slot, and a skewed cell is split across tasks and shards as
    needed. With fewer rows than shards, some shards stay empty. Empty input returns an empty DataFrame.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "sharding needs a shard, a dimension, 1 to 16 bits for each and at most 63 in all"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    tie_columns = [f"tie_{i}" for i in range(len(tie_breakers))]
    row_weight = (
        F.greatest(F.col(weight).cast("bigint"), F.lit(1)) if weight else F.lit(1)
    )
    projected = df.select(
        F.struct("*"),
        row_weight,
        F.monotonically_increasing_id(),
        *dimensions,
        *tie_breakers,
    )
    indexed = materialise(
        projected.toDF("row", "weight", "serial", *axes, *tie_columns)
    )
    with workspace(df.sparkSession, "sharding") as store:
        with_curve_index = _map_to_hilbert_curve(indexed.drop("row"), axes, bits, store)
        ranked = _with_global_rank(
            store(with_curve_index), ["curve_index", *tie_columns, "serial"], store
        )
        sharded = store(
            ranked.withColumns(
                expr_columns(
                    shard=f"int(CAST(before AS decimal(20)) * {n_shards} DIV total)"
                )
            )
        )
        shard_offsets = F.broadcast(
            sharded.groupBy("shard").agg(*named(first_rank="min(rank)"))
        )
        temp_column = temp_column_name()
        assignment_expr = (
            f"struct(curve_index, shard, rank - first_rank AS slot) AS {temp_column}"
        )
        assignments = materialise(
            sharded.join(shard_offsets, "shard").selectExpr("serial", assignment_expr)
        )
    return with_struct_fields(
        indexed.join(assignments, "serial").select("row.*", temp_column),
        F.col(temp_column),
    ).drop(temp_column)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted, contiguous range of the curve."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and the ``min_`` and ``max_`` of each dimension, so readers can prune shards."""
    bounds = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
