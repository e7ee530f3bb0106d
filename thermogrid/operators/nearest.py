"""Exact k-nearest-neighbour search by great-circle distance.

Comparing all pairs within the search radius scales quadratically with density. Places are instead
indexed in a hierarchical 3D grid, which needs no special handling for the poles or the date line.
The search descends from coarse to fine cells and prunes those that cannot contain a nearest
neighbour, so each query scans only a few small cells regardless of density.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
PLACES_PER_CELL = 64

_AXES = ("x", "y", "z")
_BITS_PER_LEVEL = 2
_DEEPEST_LEVEL = 10
_DISTANCE_TOLERANCE_KM = 1e-6


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(other_lat - lat) / 2)
    sin_half_dlon = F.sin(F.radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


@dataclass(frozen=True)
class NeighbourSearch:
    """Nearest-neighbour search within a radius of `max_km`.

    Level 0 cells are twice as wide as the radius. Each further level splits a cell in four along each axis.
    """

    max_km: float
    depth: int = 0

    def fitted_to(
        self, places: DataFrame, places_per_cell: int = PLACES_PER_CELL
    ) -> "NeighbourSearch":
        """Return a copy deep enough that no cell exceeds `places_per_cell` distinct locations.

        Depth is capped at `_DEEPEST_LEVEL` and affects only performance, never the result.
        """
        cells = F.posexplode(F.array(*map(self._cell, range(_DEEPEST_LEVEL)))).alias(
            "level", "cell"
        )
        counts = (
            self._located(places.select("lat", "lon").distinct())
            .select(cells)
            .groupBy("level", "cell")
            .count()
        )
        max_overfull_level = (
            counts.filter(F.col("count") > places_per_cell)
            .agg(F.max("level"))
            .first()[0]
        )
        return replace(
            self, depth=0 if max_overfull_level is None else max_overfull_level + 1
        )

    def nearest(
        self,
        query_points: DataFrame,
        places: DataFrame,
        count: int,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """For each query point, return the `count` nearest places within `max_km` that match on the `by` columns.

        Both inputs must have one row per `by` and `city`, with `lat` and `lon`. The result has `by`, `city`,
        `neighbour`, `distance_km` and `rank`. Ties are broken by neighbour name.
        """
        # The grid cannot separate places with identical coordinates, but only the first `count` by name can qualify.
        colocated_rank = F.row_number().over(
            Window.partitionBy(*by, "lat", "lon").orderBy("city")
        )
        places = self._located(
            places.withColumn("in_spot", colocated_rank).filter(
                F.col("in_spot") <= count
            )
        )

        query_cells = self._located(query_points.select(*by, "city", "lat", "lon"))
        query_cells = query_cells.withColumn(
            "cell", F.explode(self._top_cells_in_reach())
        )
        for level in range(1, self.depth + 1):
            query_cells = self._descend(query_cells, places, level, count, by)

        neighbour = F.struct("city", "lat", "lon").alias("to")
        indexed_places = places.select(
            *by, self._cell(self.depth).alias("cell"), neighbour
        )
        distance = great_circle_km(*map(F.col, ("lat", "lon", "to.lat", "to.lon")))
        candidates = query_cells.join(indexed_places, [*by, "cell"]).select(
            *by,
            "city",
            F.col("to.city").alias("neighbour"),
            distance.alias("distance_km"),
        )
        # Round distances so that equidistant places tie despite floating-point error.
        distance_window = Window.partitionBy(*by, "city").orderBy(
            F.rint(F.col("distance_km") * 1e9), "neighbour"
        )
        within_radius = candidates.filter(F.col("distance_km") <= self.max_km)
        return within_radius.withColumn(
            "rank", F.row_number().over(distance_window)
        ).filter(F.col("rank") <= count)

    def _descend(
        self,
        query_cells: DataFrame,
        places: DataFrame,
        level: int,
        count: int,
        by: Sequence[str],
    ) -> DataFrame:
        """Replace each candidate cell with its non-empty children that may contain a nearest neighbour."""
        bounding_boxes = places.groupBy(
            *by, self._cell(level - 1).alias("cell"), self._cell(level).alias("child")
        ).agg(
            F.count("*").alias("places"),
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        )
        axis_offsets = [
            (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
            for axis in _AXES
        ]
        distance_bounds = {
            "at_least": F.sqrt(
                sum(
                    F.greatest(below, above, F.lit(0.0)) ** 2
                    for below, above in axis_offsets
                )
            ),
            "at_most": F.sqrt(
                sum(F.least(below, above) ** 2 for below, above in axis_offsets)
            ),
        }
        children = (
            query_cells.join(bounding_boxes, [*by, "cell"])
            .withColumns(distance_bounds)
            .filter(F.col("at_least") <= self._reach_km)
        )

        # Prune cells beyond the distance guaranteed to contain `count` places, capped at the search radius.
        query_window = Window.partitionBy(*by, "city")
        has_enough_places = (
            F.sum("places").over(query_window.orderBy("at_most")) >= count
        )
        pruning_radius = F.min(
            F.when(F.col("enough"), F.col("at_most")).otherwise(self._reach_km)
        ).over(query_window)
        bounded_cells = children.withColumn("enough", has_enough_places).withColumn(
            "assured", pruning_radius
        )
        candidate_cells = bounded_cells.filter(
            F.col("at_least") <= F.col("assured") + _DISTANCE_TOLERANCE_KM
        )
        return candidate_cells.withColumn("cell", F.col("child")).select(
            *query_cells.columns
        )

    @property
    def _reach_km(self) -> float:
        return self.max_km + _DISTANCE_TOLERANCE_KM

    @staticmethod
    def _located(places: DataFrame) -> DataFrame:
        """Add Earth-centred `x`, `y` and `z` in kilometres. Chord distance preserves great-circle distance order."""
        lat, lon = F.radians("lat"), F.radians("lon")
        unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
        return places.withColumns(
            {
                axis: EARTH_RADIUS_KM * component
                for axis, component in zip(_AXES, unit_vector)
            }
        )

    def _index(self, coordinate: Column, level: int) -> Column:
        """Return the cell index along one axis. Power-of-two scaling is exact, so each cell has exactly one parent."""
        return F.floor(
            coordinate / (2 * self._reach_km) * 2 ** (_BITS_PER_LEVEL * level)
        )

    def _cell(self, level: int) -> Column:
        return F.array(*[self._index(F.col(axis), level) for axis in _AXES])

    def _top_cells_in_reach(self) -> Column:
        """Return the level 0 cells to search: two per axis, since the search radius is half a cell's width."""
        axis_indices = [
            [self._index(F.col(axis) - self._reach_km, 0) + offset for offset in (0, 1)]
            for axis in _AXES
        ]
        return F.array(*[F.array(*cell) for cell in product(*axis_indices)])
