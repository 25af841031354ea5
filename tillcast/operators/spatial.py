"""Exact geospatial neighbour searches that avoid an all-pairs join in dense areas.

Space is divided into cubic cells, and each cell into 4 x 4 x 4 child cells, until no cell holds more than a
few points. A search starts in the cells around the query point and descends with one join per level, comparing
the point with each cell's bounding box. Out-of-range cells are pruned, cells that lie fully in range are
counted in aggregate, and per-point distances are computed only for the few remaining leaf cells.

A point is a row with valid ``latitude`` and ``longitude``. Callers must first merge rows with equal coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.geo import cartesian_km, chord_km, great_circle_km
from tillcast.operators.columns import union_all
from tillcast.operators.keyed import join_summary
from tillcast.scratch import materialize

COORDINATES = ["latitude", "longitude"]
MAX_LEAF_POINTS = 48

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
_SPLIT_FACTOR = 4
_MAX_LEVEL = 14
# A patch id packs three cell indexes into 21 bits each, which is enough down to the minimum radius.
_PATCH_BASE = 1 << 21
_MIN_RADIUS_KM = 0.02
# Rounding tolerance for Euclidean comparisons; borderline cases are decided by the great-circle distance.
_EPSILON_KM = 1e-9


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(
        dict(
            zip(_AXES, cartesian_km(F.col("latitude"), F.col("longitude")), strict=True)
        )
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)


class _HierarchicalGrid:
    """A multi-level grid index over ``targets`` (points with a ``weight`` and a ``label``), grouped by ``keys``."""

    def __init__(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        radius_km: float,
        max_leaf_points: int,
    ):
        if radius_km < _MIN_RADIUS_KM:
            raise ValueError(f"The radius must be at least {_MIN_RADIUS_KM} km.")
        self.targets = materialize(_with_cartesian_coordinates(targets), "spots")
        self.keys = list(keys)
        self.radius_km = radius_km
        self.reach = chord_km(radius_km)
        self.top_side = 2 * (self.reach + _EPSILON_KM)
        self.depth = self._first_level_without_crowding(max_leaf_points)

    def _indexes(self, level: int) -> list[Column]:
        """Return a point's cell indexes at ``level``. Scaling by a power of two is exact, so levels nest exactly."""
        return [
            F.floor(F.col(axis) / self.top_side * float(_SPLIT_FACTOR**level))
            for axis in _AXES
        ]

    def _cell(self, level: int, prefix: str = "cell") -> list[Column]:
        return [
            index.alias(f"{prefix}_{axis}")
            for index, axis in zip(self._indexes(level), _AXES, strict=True)
        ]

    def patch(self) -> Column:
        """Return the level-1 cell id. The cell's diagonal is below the radius, so its points are all neighbours."""
        x, y, z = self._indexes(1)
        return (x * _PATCH_BASE + y) * _PATCH_BASE + z

    def _first_level_without_crowding(self, max_leaf_points: int) -> int:
        for level in range(_MAX_LEVEL):
            cell_counts = self.targets.groupBy(*self.keys, *self._cell(level)).count()
            if cell_counts.filter(F.col("count") > max_leaf_points).isEmpty():
                return level
        return _MAX_LEVEL

    def _join(self, frontier: DataFrame, cell_contents: DataFrame) -> DataFrame:
        # Each level fans out the rows. A broadcast join would leave them all in the few tasks that read the probes.
        return join_summary(
            frontier, cell_contents.hint("shuffle_hash"), [*self.keys, *_CELL_COLUMNS]
        )

    def start(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with the eight top-level cells that its search radius can overlap."""
        frontier = _with_cartesian_coordinates(probes.select(*self.keys, *COORDINATES))
        for axis, cell_col in zip(_AXES, _CELL_COLUMNS, strict=True):
            lower_index = F.floor(F.col(axis) / self.top_side - 0.5)
            frontier = frontier.withColumn(
                cell_col, F.explode(F.array(lower_index, lower_index + 1))
            )
        return frontier

    def descend(self, frontier: DataFrame, level: int) -> DataFrame:
        """Expand each probe's cells to their in-range children, with ``nearest`` and ``farthest`` distance bounds."""
        bounding_boxes = self.targets.groupBy(
            *self.keys, *self._cell(level - 1), *self._cell(level, "child")
        ).agg(
            F.min(self.patch()).alias("other_patch"),
            F.sum("weight").alias("weight"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        gaps = [
            (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
            for axis in _AXES
        ]
        children = self._join(frontier, bounding_boxes).withColumns(
            {
                **{f"cell_{axis}": F.col(f"child_{axis}") for axis in _AXES},
                "nearest": _euclidean_norm(
                    [F.greatest(below, above, F.lit(0.0)) for below, above in gaps]
                ),
                "farthest": _euclidean_norm(
                    [F.least(below, above) for below, above in gaps]
                ),
            }
        )
        return children.filter(F.col("nearest") <= self.reach + _EPSILON_KM)

    def measure(self, frontier: DataFrame) -> DataFrame:
        """Join each probe to the in-range targets in its leaf cells and add their ``distance_km``."""
        leaf_points = self.targets.select(
            *self.keys,
            *self._cell(self.depth),
            *(F.col(name).alias(f"other_{name}") for name in (*COORDINATES, *_AXES)),
            self.patch().alias("other_patch"),
            "weight",
            "label",
        )
        chord = _euclidean_norm(
            [F.col(axis) - F.col(f"other_{axis}") for axis in _AXES]
        )
        distance = great_circle_km(
            *map(F.col, COORDINATES), *(F.col(f"other_{name}") for name in COORDINATES)
        )
        is_borderline = F.abs(chord - self.reach) <= _EPSILON_KM
        in_range = F.when(is_borderline, distance <= self.radius_km).otherwise(
            chord < self.reach
        )
        return (
            self._join(frontier, leaf_points)
            .filter(in_range)
            .withColumn("distance_km", distance)
        )


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    label_col: str,
    radius_km: float,
    keys: Sequence[str] = (),
    max_leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Return, for each probe, the ``label_col`` and ``distance_km`` of the nearest target with matching ``keys``.

    Ties are broken by the smallest label. Probes with no target within ``radius_km`` are omitted.
    """
    point_keys = [*keys, *COORDINATES]
    labelled_targets = targets.select(
        *point_keys, F.col(label_col).alias("label"), F.lit(1).alias("weight")
    )
    grid = _HierarchicalGrid(labelled_targets, keys, radius_km, max_leaf_points)
    # Every bounding box contains a target, so the nearest target is no farther than any box's farthest corner.
    upper_bound = F.min("farthest").over(Window.partitionBy(*point_keys))
    frontier = grid.start(probes)
    for level in range(1, grid.depth + 1):
        candidates = grid.descend(frontier, level).withColumn("bound", upper_bound)
        frontier = candidates.filter(
            F.col("nearest") <= F.col("bound") + _EPSILON_KM
        ).select(*frontier.columns)
    best_match = F.min(F.struct("distance_km", F.col("label").alias(label_col)))
    return (
        grid.measure(frontier)
        .groupBy(*point_keys)
        .agg(best_match.alias("best"))
        .select(*point_keys, "best.*")
    )


def sum_weight_within_radius(
    points: DataFrame,
    weight_col: str,
    radius_km: float,
    max_leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Sum ``weight_col`` within ``radius_km`` of each point, including the point itself, grouped by ``other_patch``.

    A patch is a cell small enough that its points are all neighbours; ``patch`` is the point's own. Two points
    are connected in the neighbour graph if and only if their patches are connected with these rows as edges.
    """
    weighted_points = points.select(
        *COORDINATES, F.col(weight_col).alias("weight"), F.lit(0).alias("label")
    )
    grid = _HierarchicalGrid(weighted_points, (), radius_km, max_leaf_points)
    fully_in_range = F.col("farthest") <= grid.reach - _EPSILON_KM
    frontier, match_dfs = grid.start(grid.targets), []
    for level in range(1, grid.depth + 1):
        candidates = grid.descend(frontier, level)
        match_dfs.append(candidates.filter(fully_in_range))
        frontier = candidates.filter(~fully_in_range).select(*frontier.columns)
    match_dfs.append(grid.measure(frontier))
    matches = union_all(
        *(df.select(*COORDINATES, "other_patch", "weight") for df in match_dfs)
    )
    totals = matches.groupBy(*COORDINATES, "other_patch").agg(
        F.sum("weight").alias(weight_col)
    )
    return _with_cartesian_coordinates(totals).select(
        *COORDINATES, grid.patch().alias("patch"), "other_patch", weight_col
    )
