"""Exact nearest-site and within-radius queries on the sphere, using a hierarchical grid index.

Sites are grouped into nested cells, 16 per parent. Queries are joined to one level at a time,
pruning cells that cannot affect the result. The nearest-site search needs no initial radius, and
a dense cluster entirely within range is handled as one aggregated row instead of one row per site.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadloom.functions.curves import sum_columns
from loadloom.functions.geometry import EARTH_RADIUS_M
from loadloom.functions.sphere import great_circle_m, unit_vector
from loadloom.operators.joins import lookup_join, estimate_row_bytes
from loadloom.sources.storage import materialize

# Cells at the deepest level are 15 cm wide. The tree stops earlier once no cell has more than
# _SITES_PER_LEAF sites.
_LEVELS = 14
_SITES_PER_LEAF = 32

# Distance bounds are unit-sphere chord lengths. This tolerance (a few micrometres) covers rounding.
_EPSILON = 1e-12

_DISTANCE_EXPR = great_circle_m("lon", "lat", "site_lon", "site_lat")


def _chord_length_expr(offset_template: str) -> str:
    offsets = [offset_template.format(axis) for axis in "xyz"]
    return "sqrt(" + " + ".join(f"{term} * {term}" for term in offsets) + ")"


_MIN_BOX_DISTANCE_EXPR = _chord_length_expr(
    "greatest(_child.min_{0} - _{0}, _{0} - _child.max_{0}, 0D)"
)
_MAX_BOX_DISTANCE_EXPR = _chord_length_expr(
    "greatest(_{0} - _child.min_{0}, _child.max_{0} - _{0})"
)


class SiteTree:
    """Spatial index of sites (``site_lon``, ``site_lat``), searched separately per ``keys`` value.

    ``value_columns`` are the columns summed by :meth:`sum_within`. Queries must be distinct rows
    with ``lon``, ``lat`` and the key columns.
    """

    def __init__(
        self, sites: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
    ) -> None:
        self._keys = list(keys)
        self._amounts = list(value_columns)
        self._site_columns = [name for name in sites.columns if name not in keys]
        self._sites = materialize(_with_xyz_and_cell(sites, "site_lon", "site_lat"))
        self._cells = materialize(self._occupied_cells())
        self._levels = self._useful_levels()

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Add ``distance_m`` and the nearest site's columns, breaking ties by their lowest values.

        Queries whose keys match no site are dropped.
        """
        sample_distance = _chord_length_expr("(child.first_{0} - _{0})")
        upper_bound = F.expr(
            f"array_min(transform(_children, child -> {sample_distance}))"
        )
        # Seed the bound from the smallest non-empty cell containing the query to prune early.
        df = _with_xyz_and_cell(queries, "lon", "lat").withColumn("_reach", F.lit(None))
        for level in reversed(self._levels[1:]):
            with_parent = df.withColumn(
                "_cell", F.expr(_cell_id_expr(str(level.number - 1)))
            )
            df = self._with_children(with_parent, level, "left")
            df = df.withColumn("_reach", F.coalesce("_reach", upper_bound)).drop(
                "_children"
            )
        df = self._at_root(df)
        for level in self._levels:
            is_tight = F.coalesce(
                F.col("_reach") <= math.pi / 4**level.number, F.lit(False)
            )
            df = (
                self._with_children(df, level, "inner")
                .withColumn("_reach", F.least("_reach", F.when(~is_tight, upper_bound)))
                .withColumn("_child", F.explode("_children"))
                .filter(f"{_MIN_BOX_DISTANCE_EXPR} <= _reach + {_EPSILON}")
                .withColumn("_cell", F.col("_child.cell"))
                .drop("_children", "_child")
            )
        nearest_site = F.min(
            F.struct(F.expr(_DISTANCE_EXPR).alias("distance_m"), *self._site_columns)
        )
        within_bound = (
            f"2 * sin({_DISTANCE_EXPR} / {2 * EARTH_RADIUS_M}) <= _reach + {_EPSILON}"
        )
        candidates = self._with_sites(df, "inner").filter(within_bound)
        matches = candidates.groupBy(*queries.columns).agg(nearest_site.alias("best"))
        return matches.select(*queries.columns, "best.*")

    def sum_within(self, queries: DataFrame, radius_m: float) -> DataFrame:
        """Sum the values of sites at most ``radius_m`` away. Queries with no match are dropped."""
        chord = 2 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
        df = self._at_root(_with_xyz_and_cell(queries, "lon", "lat")).withColumn(
            "_settled", F.lit(None)
        )
        fully_inside = f"{_MAX_BOX_DISTANCE_EXPR} < {chord - _EPSILON!r}D"
        for level in self._levels:
            df = (
                self._with_children(df, level, "left")
                .withColumn("_child", F.explode_outer("_children"))
                .filter(f"{_MIN_BOX_DISTANCE_EXPR} <= {chord + _EPSILON!r}D")
                .withColumn(
                    "_settled", F.expr(f"IF({fully_inside}, _child.amounts, _settled)")
                )
                .withColumn("_cell", F.expr("IF(_settled IS NULL, _child.cell, NULL)"))
                .drop("_children", "_child")
            )
        in_radius = f"_settled IS NOT NULL OR (site_lon IS NOT NULL AND {_DISTANCE_EXPR} <= {radius_m})"
        return (
            self._with_sites(df, "left")
            .filter(in_radius)
            .groupBy(*queries.columns)
            .agg(
                *(
                    F.expr(f"sum(coalesce(_settled.{c}, {c})) AS {c}")
                    for c in self._amounts
                )
            )
        )

    def _occupied_cells(self) -> DataFrame:
        """Return each non-empty ``_child`` per ``_cell`` with its extent, totals and one site."""
        sites_by_level = self._sites.selectExpr(
            "*", f"explode(sequence(1, {_LEVELS})) AS _level"
        )
        agg_names = ("min", "max", "first")
        cells = sites_by_level.groupBy(
            *self._keys,
            "_level",
            F.expr(_cell_id_expr("_level - 1")).alias("_cell"),
            F.expr(_cell_id_expr("_level")).alias("cell"),
        ).agg(
            *(
                F.expr(f"{agg}(_{axis}) AS {agg}_{axis}")
                for axis in "xyz"
                for agg in agg_names
            ),
            F.struct(F.count("*").alias("_sites"), *sum_columns(self._amounts)).alias(
                "amounts"
            ),
        )
        parent_keys = [*self._keys, "_level", "_cell"]
        return cells.select(
            *parent_keys, F.struct(*cells.columns[len(parent_keys) :]).alias("_child")
        )

    def _useful_levels(self) -> list[Row]:
        """Return levels from the deepest with one parent to the first within the leaf capacity."""
        level_stats = self._cells.groupBy(F.col("_level").alias("number")).agg(
            F.min("_cell").alias("first_cell"),
            F.max("_cell").alias("last_cell"),
            F.max("_child.amounts._sites").alias("crowd"),
            F.sum(estimate_row_bytes(self._cells)).alias("size"),
        )
        selected = []
        for level in sorted(level_stats.collect()):
            selected = (
                [level] if level.first_cell == level.last_cell else [*selected, level]
            )
            if level.crowd <= _SITES_PER_LEAF:
                break
        return selected or [Row(number=1, first_cell=0, size=0)]

    def _at_root(self, df: DataFrame) -> DataFrame:
        # A plain literal would be constant-folded, which would remove the equi-join condition.
        return df.withColumn(
            "_cell", F.expr(f"explode(array({self._levels[0].first_cell}L))")
        )

    def _with_children(self, df: DataFrame, level: Row, how: str) -> DataFrame:
        parent_keys = [*self._keys, "_cell"]
        children = (
            self._cells.filter(F.col("_level") == level.number)
            .groupBy(*parent_keys)
            .agg(F.collect_list("_child").alias("_children"))
        )
        return lookup_join(df, children, parent_keys, how, level.size)

    def _with_sites(self, df: DataFrame, how: str) -> DataFrame:
        leaf_expr = f"{_cell_id_expr(str(self._levels[-1].number))} AS _cell"
        sites = self._sites.selectExpr(*self._keys, leaf_expr, *self._site_columns)
        return lookup_join(df, sites, [*self._keys, "_cell"], how)


def _with_xyz_and_cell(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Add each point's unit vector and its grid column and row at the deepest level."""
    cells_per_axis = 4**_LEVELS
    return df.selectExpr(
        "*",
        *(f"{value} AS _{axis}" for axis, value in zip("xyz", unit_vector(lon, lat))),
        f"pmod(floor(({lon} + 180) / 360 * {cells_per_axis}), {cells_per_axis}) AS _column",
        f"pmod(floor(({lat} + 90) / 360 * {cells_per_axis}), {cells_per_axis}) AS _row",
    )


def _cell_id_expr(level: str) -> str:
    column, row = (
        f"shiftright({name}, 2 * ({_LEVELS} - ({level})))"
        for name in ("_column", "_row")
    )
    return f"{column} * {4**_LEVELS} + {row}"
