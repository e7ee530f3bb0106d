"""Detect weather events: clusters of hot or cold days that are adjacent in space and time.

Cities are assigned to one-degree grid cells. A `spot` encodes a cell, a day and an extreme type (hot
or cold). Two spots of the same type are adjacent if day, latitude and longitude each differ by at most
one. The number of spots per day is bounded by the grid size, regardless of the number of cities.

Spots are partitioned into overlapping fixed-size tiles, and each tile is labelled in a single task.
Only the few labels that share a spot in an overlap go through distributed connected components.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.functions import temperature
from thermogrid.limits import DEFAULT_LIMITS, ValidationLimits
from thermogrid.operators.city_days import get_latest_records
from thermogrid.operators.components import connected_components, relabel
from thermogrid.sources.workspace import checkpoint

TILE_SIZE = 96

# A spot is encoded as one integer, the sum of its coordinates times these strides, so neighbours are at fixed offsets.
_STRIDES = {"day_no": 1 << 36, "cell_lat": 1 << 20, "cell_lon": 1 << 4}
_OFFSETS = [
    int(np.dot(steps, list(_STRIDES.values())))
    for steps in product((-1, 0, 1), repeat=3)
    if steps > (0, 0, 0)
]


def detect_weather_events(
    weather: DataFrame,
    city_list: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per event, with its date range, city counts and most extreme temperature."""
    extreme_days = checkpoint(_find_extreme_days(weather, city_list, limits))
    events = _map_spots_to_events(
        extreme_days.select("spot", *_STRIDES).distinct(), tile_size
    )

    # Pre-aggregate by city so that a continent-wide event is not processed by a single task.
    per_city = (
        extreme_days.join(events, "spot")
        .groupBy("event", "is_hot", "city")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("temp_mean_f").alias("highest"),
            F.min("temp_mean_f").alias("lowest"),
        )
    )
    is_hot = F.col("is_hot")
    return (
        per_city.groupBy("event", "is_hot")
        .agg(
            F.min("start_date").alias("start_date"),
            F.min_by("city", F.struct("start_date", "city")).alias("first_city"),
            F.when(is_hot, "hot").otherwise("cold").alias("kind"),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("cities"),
            F.sum("days").alias("city_days"),
            F.when(is_hot, F.max("highest"))
            .otherwise(F.min("lowest"))
            .alias("extreme_temp_f"),
        )
        .drop("event", "is_hot")
    )


def _find_extreme_days(
    weather: DataFrame, city_list: DataFrame, limits: ValidationLimits
) -> DataFrame:
    temp = F.col("temp_mean_f")
    is_extreme = limits.plausible_temperature(temp) & (
        temperature.is_hot(temp) | temperature.is_cold(temp)
    )
    cells = city_list.select(
        "city", F.floor("lat").alias("cell_lat"), F.floor("lon").alias("cell_lon")
    )
    extreme_days = (
        get_latest_records(weather)
        .select("city", "date", temp)
        .where(is_extreme)
        .join(cells, "city")
        .withColumns(
            {
                "is_hot": temperature.is_hot(temp),
                "day_no": F.unix_date("date").cast("long"),
            }
        )
    )
    linear_index = sum(F.col(axis) * stride for axis, stride in _STRIDES.items())
    return extreme_days.withColumn("spot", linear_index + F.col("is_hot").cast("long"))


def _map_spots_to_events(spots: DataFrame, tile_size: int) -> DataFrame:
    """Map every `spot` to its `event`."""

    def explode_tile_indices(axis: str) -> Column:
        # Each tile overlaps the next by one cell, so any two adjacent spots share a tile.
        current, previous = (
            F.floor((F.col(axis) - offset) / tile_size) for offset in (0, 1)
        )
        return F.explode(F.sequence(previous, current))

    for axis in _STRIDES:
        spots = spots.withColumn(axis, explode_tile_indices(axis))
    labelled = spots.groupBy(*_STRIDES).applyInPandas(
        _label_tile, "spot bigint, label bigint"
    )
    labels = checkpoint(
        labelled.groupBy("spot").agg(F.collect_set("label").alias("labels"))
    )

    min_label = F.array_min("labels")
    overlap_edges = labels.select(min_label.alias("a"), F.explode("labels").alias("b"))
    return relabel(
        labels.select("spot", min_label.alias("event")),
        "event",
        connected_components(overlap_edges),
    )


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Label each spot with the smallest spot in its connected component within the tile, using union-find."""
    spots = np.sort(tile["spot"].to_numpy())
    edges = []
    for offset in _OFFSETS:
        candidate_idx = np.searchsorted(spots, spots + offset).clip(max=len(spots) - 1)
        source_idx = np.flatnonzero(spots[candidate_idx] == spots + offset)
        edges.append(np.stack([source_idx, candidate_idx[source_idx]]))
    edges = np.concatenate(edges, axis=1)

    parent = np.arange(len(spots))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pd.DataFrame({"spot": spots, "label": spots[parent]})
