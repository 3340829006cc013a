"""Bias calibration and redundancy detection for co-located temperature sensors.

A *cell* is a (location, hour) bucket. A sensor's value in a cell is its mean measure for that bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorloom.functions import clock
from sensorloom.functions.sql import expr_columns, named
from sensorloom.operators.components import connected_components
from sensorloom.operators.readings import (
    compute_hourly_means,
    filter_temperature_readings,
)
from sensorloom.operators.skew import Lookup, lookup_join
from sensorloom.storage import checkpoint, materialize_to_parquet

LOCATION_HOUR_KEY = ("location", "hour_start")


def calibrate_sensor_bias(readings: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Estimate each sensor's constant bias by alternately fitting cell levels and sensor biases.

    The bias denominator is the sensor's cell count plus one, which shrinks low-sample estimates towards zero.
    Cell values are materialised once. Each iteration reduces them by partial aggregation and writes only the biases.
    """
    hourly_means = materialize_to_parquet(
        compute_hourly_means(
            filter_temperature_readings(readings), "sensor_id", "location"
        )
    )
    cell_stats = hourly_means.groupBy(*LOCATION_HOUR_KEY).agg(
        *named(level="avg(value)", n_sensors="count(*)")
    )
    levels = Lookup(
        materialize_to_parquet(
            cell_stats.filter("location IS NOT NULL AND n_sensors > 1").drop(
                "n_sensors"
            )
        )
    )

    def estimate_biases(levels: Lookup) -> DataFrame:
        aggregations = named(
            n_cells="count(*)", bias="sum(value - level) / (count(*) + 1)"
        )
        return materialize_to_parquet(
            levels.join(hourly_means, LOCATION_HOUR_KEY, "inner")
            .groupBy("sensor_id")
            .agg(*aggregations)
        )

    colocated_means = materialize_to_parquet(
        levels.join(hourly_means, LOCATION_HOUR_KEY, "inner").drop("level")
    )
    biases = Lookup(estimate_biases(levels))
    for _ in range(n_iterations - 1):
        corrected_levels = (
            biases.join(colocated_means, ["sensor_id"])
            .groupBy(*LOCATION_HOUR_KEY)
            .agg(*named(level="avg(value - bias)"))
        )
        biases = biases.updated(estimate_biases(levels.updated(corrected_levels)))
    return (
        hourly_means.select("sensor_id")
        .distinct()
        .join(biases.table, "sensor_id", "left")
        .fillna(0)
    )


def _build_level_matrix(sensor_locations: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pivot cell values into a matrix and return it with the room of each column.

    The matrix has one row per (sensor, location) and one column per cell shared by at least two rows.
    Missing values are NaN.
    """
    cell_lists = sensor_locations["cells"].combine_chunks()
    rooms, hours, levels = (
        field.to_numpy() for field in cell_lists.flatten().flatten()
    )
    cells, cell_indices, cell_counts = np.unique(
        np.column_stack([rooms, hours]), axis=0, return_inverse=True, return_counts=True
    )
    col_indices = np.cumsum(cell_counts > 1)[cell_indices] - 1
    is_shared = cell_counts[cell_indices] > 1
    matrix = np.full(
        (sensor_locations.num_rows, np.count_nonzero(cell_counts > 1)), np.nan
    )
    matrix[
        cell_lists.value_parent_indices().to_numpy()[is_shared], col_indices[is_shared]
    ] = levels[is_shared]
    return matrix, cells[cell_counts > 1, 0]


@dataclass(frozen=True)
class RedundancyRule:
    """Links sensors with at least ``min_cells`` shared cells and a mean absolute difference below ``max_difference``.

    Each location's sensors are hash-partitioned into blocks. Each pair of blocks (a *tile*) is compared as a
    matrix in its own task, which distributes skewed locations across the cluster. Every (sensor, location) row
    includes all of the sensor's cells, so a pair can be fully evaluated in its first shared room and a tile
    returns one row per sensor. The exception is a sensor in more than ``max_rooms`` locations, such as a factory
    default id: its rows include only the local cells, and its partial pair results are summed across rooms.
    """

    min_cells: int = 12
    max_difference: float = 1.500001
    block_size: int = 256
    max_rooms: int = 8

    def groups(self, hourly_means: DataFrame) -> DataFrame:
        """Return each sensor's connected component and link count, given materialised hourly means."""
        comparisons = materialize_to_parquet(self.compare(hourly_means))
        partials_by_pair = comparisons.filter("shared > 0").groupBy(
            *named(a="least(a, b)", b="greatest(a, b)")
        )
        aggregations = named(
            shared="sum(shared)", difference="sum(total) / sum(shared)"
        )
        is_link = f"shared >= {self.min_cells} AND difference < {self.max_difference}D"
        cross_room_links = materialize_to_parquet(
            partials_by_pair.agg(*aggregations).filter(is_link).select("a", "b")
        )
        tile_links = comparisons.filter("n_links > 0")

        endpoints = cross_room_links.selectExpr(
            "explode(array(a, b)) AS sensor_id", "1L AS n_links"
        )
        degrees = (
            endpoints.union(tile_links.select("a", "n_links"))
            .groupBy("sensor_id")
            .agg(*named(n_links="sum(n_links)"))
        )
        components = connected_components(
            cross_room_links.union(tile_links.select("a", "b"))
        )
        members = checkpoint(
            hourly_means.select("sensor_id")
            .distinct()
            .join(degrees, "sensor_id", "left")
            .join(components.toDF("sensor_id", "component"), "sensor_id", "left")
            .withColumns(
                expr_columns(
                    component="coalesce(component, sensor_id)",
                    n_links="coalesce(n_links, 0)",
                )
            )
        )
        groups = members.groupBy("component").agg(
            *named(group_id="min(sensor_id)", group_size="count(*)")
        )
        return lookup_join(members, groups, ["component"]).select(
            "sensor_id", "group_id", "group_size", "n_links"
        )

    def compare(self, hourly_means: DataFrame) -> DataFrame:
        """Compare sensors pairwise within each tile and return resolved links and partial aggregates.

        A row with ``n_links > 0`` holds the link count of ``a`` in one tile and a sensor ``b`` in the same
        component. A row with ``shared > 0`` holds one room's partial aggregate for an unresolved pair: the
        number of shared cells and their ``total`` absolute difference.
        """
        sensor_locations = checkpoint(self._stays(hourly_means))
        room_counts = sensor_locations.groupBy("room").count().filter("count > 1")
        block_counts = room_counts.select(
            "room", *named(n_blocks=f"int(ceil(count / {self.block_size}))")
        )
        tiles = (
            lookup_join(sensor_locations, block_counts, ["room"], "inner")
            .withColumns(expr_columns(block="pmod(hash(sensor_id), n_blocks)"))
            .withColumns(expr_columns(other="explode(sequence(0, n_blocks - 1))"))
            .withColumns(
                expr_columns(low="least(block, other)", high="greatest(block, other)")
            )
        )
        schema = "a string, b string, n_links bigint, shared bigint, total double"
        return tiles.groupBy("room", "low", "high").applyInArrow(
            lambda tile: self._compare_tile(tile), schema
        )

    def _stays(self, hourly_means: DataFrame) -> DataFrame:
        cell_expr = f"struct(room, {clock.epoch_micros('hour_start')} AS hour, value)"
        located_means = hourly_means.filter("location IS NOT NULL").withColumns(
            expr_columns(room="xxhash64(location)")
        )
        room_cells = checkpoint(
            located_means.groupBy("sensor_id", "room").agg(
                *named(cells=f"collect_list({cell_expr})")
            )
        )
        sensor_stats = room_cells.groupBy("sensor_id").agg(
            *named(n_cells="sum(size(cells))", roams=f"count(*) > {self.max_rooms}")
        )
        sensor_locations = lookup_join(
            room_cells,
            sensor_stats.filter(f"n_cells >= {self.min_cells}"),
            ["sensor_id"],
            "inner",
        )
        cell_cols = expr_columns(
            elsewhere="n_cells - size(cells)",
            cells="flatten(collect_list(cells) OVER (PARTITION BY sensor_id, if(roams, room, 0)))",
        )
        return sensor_locations.withColumns(cell_cols).drop("n_cells")

    def _compare_tile(self, tile: pa.Table) -> pa.Table:
        matrix, rooms = _build_level_matrix(tile)
        block_ids, n_other_room_cells, exceeds_max_rooms = (
            tile[name].to_numpy() for name in ("block", "elsewhere", "roams")
        )
        room, left_block, right_block = (
            tile[name][0].as_py() for name in ("room", "low", "high")
        )
        right_rows = np.flatnonzero(block_ids == right_block)
        n_links = np.zeros(len(matrix), np.int64)
        component_ids = np.arange(len(matrix))
        results = []
        for row in np.flatnonzero(block_ids == left_block):
            candidates = (
                right_rows[right_rows > row]
                if left_block == right_block
                else right_rows
            )
            observed_cols = np.flatnonzero(~np.isnan(matrix[row]))
            abs_diffs = np.abs(
                matrix[np.ix_(candidates, observed_cols)] - matrix[row, observed_cols]
            )
            is_shared = ~np.isnan(abs_diffs)
            n_shared = is_shared.sum(axis=1)
            total_diff = np.nansum(abs_diffs, axis=1)
            is_first_shared_room = is_shared[:, rooms[observed_cols] == room].any(
                axis=1
            ) & ~is_shared[:, rooms[observed_cols] < room].any(axis=1)
            max_extra_shared = np.where(
                exceeds_max_rooms[candidates] | exceeds_max_rooms[row],
                np.minimum(n_other_room_cells[candidates], n_other_room_cells[row]),
                0,
            )
            is_eligible = is_first_shared_room & (
                n_shared + max_extra_shared >= self.min_cells
            )

            linked_rows = candidates[
                is_eligible
                & (max_extra_shared == 0)
                & (total_diff < self.max_difference * n_shared)
            ]
            n_links[linked_rows] += 1
            n_links[row] += len(linked_rows)
            component_ids[np.isin(component_ids, component_ids[linked_rows])] = (
                component_ids[row]
            )
            is_partial = is_eligible & (max_extra_shared > 0)
            results.append(
                np.broadcast_arrays(
                    row,
                    candidates[is_partial],
                    0,
                    n_shared[is_partial],
                    total_diff[is_partial],
                )
            )
        linked_rows = np.flatnonzero(n_links)
        results.append(
            np.broadcast_arrays(
                linked_rows, component_ids[linked_rows], n_links[linked_rows], 0, 0.0
            )
        )
        a_indices, b_indices, *metrics = map(np.concatenate, zip(*results))
        endpoints = [
            tile["sensor_id"].take(a_indices),
            tile["sensor_id"].take(b_indices),
        ]
        return pa.table(
            [*endpoints, *metrics], ["a", "b", "n_links", "shared", "total"]
        )


def redundant_sensor_groups(
    readings: DataFrame, rule: RedundancyRule = RedundancyRule()
) -> DataFrame:
    """Group redundant temperature sensors that ``rule`` links directly or transitively."""
    return rule.groups(
        checkpoint(
            compute_hourly_means(
                filter_temperature_readings(readings), "sensor_id", "location"
            )
        )
    )
