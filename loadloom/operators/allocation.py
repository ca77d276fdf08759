"""Allocate load from block groups to areas using a weighted crosswalk.

Each load row joins to every crosswalk row with the same block group and charger type. Strings must
match exactly, null keys never match, duplicate rows all count, and weights are not normalised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.curves import (
    PORT_PARTS,
    all_not_null,
    split_port_parts,
    sum_columns,
    sum_hourly_curve,
    ceil_ports,
)
from loadloom.operators.joins import (
    lookup_join,
    validate_join_key_types,
    estimate_row_bytes,
)
from loadloom.schemas import SCENARIO_YEAR_KEYS, HOURS, SERIES_KEYS, UTILITY_CURVE_KEYS
from loadloom.sources.tables import MissingColumnsError, require_columns

ADDITIVE_MEASURES = [*HOURS, *PORT_PARTS]

_CROSSWALK_KEY_RENAMES = {
    "destination_bgrp": "geoid",
    "charger_type": "charge_category",
}
_CATEGORY_CASE_KEYS = ["charge_category", *SCENARIO_YEAR_KEYS]
_HIGH_FAN_OUT = 16

# A district is a geoid without its last four characters. It is used only for partitioning.
_DISTRICT_EXPR = "left(string(geoid), length(string(geoid)) - 4)"


def rename_crosswalk_keys(crosswalk: DataFrame) -> DataFrame:
    """Rename the crosswalk's two join keys to match the load table."""
    return crosswalk.withColumnsRenamed(_CROSSWALK_KEY_RENAMES)


@dataclass(frozen=True)
class Weights:
    """A crosswalk with the size and fan-out statistics that determine its join strategy.

    Jobs that write their aggregates under :func:`~loadloom.session.preserve_partitioning` can set
    ``by_district``. Both sides are then shuffled regardless of size, co-locating neighbouring block
    groups. These mostly map to the same areas, so few partial sums need to be shuffled afterwards.
    """

    rows: DataFrame
    size_bytes: int
    few_per_key: bool
    by_district: bool = False

    @classmethod
    def of(
        cls, crosswalk: DataFrame, area_cols: Sequence[str], by_district: bool = False
    ) -> "Weights":
        """Select the keys, weight and ``area_cols`` of ``crosswalk`` and compute join statistics."""
        required_cols = [*_CROSSWALK_KEY_RENAMES, "weight", *area_cols]
        keys = [
            F.col(old_name).alias(new_name)
            for old_name, new_name in _CROSSWALK_KEY_RENAMES.items()
        ]
        df = require_columns(crosswalk, required_cols, "the crosswalk").select(
            *keys, "weight", *area_cols
        )
        df = df.filter(all_not_null(SERIES_KEYS))
        size_bytes, max_fan_out = (
            df.groupBy(*SERIES_KEYS)
            .agg(
                F.sum(estimate_row_bytes(df)).alias("size"),
                F.count("*").alias("fan_out"),
            )
            .agg(F.sum("size"), F.max("fan_out"))
            .first()
        )
        few_per_key = (max_fan_out or 0) <= _HIGH_FAN_OUT
        if not few_per_key:
            df = df.groupBy(*df.columns).agg(F.count("*").alias("_repeats"))
        return cls(df, size_bytes or 0, few_per_key, by_district)

    def apply(
        self, loads: DataFrame, keep_cols: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Join loads to the crosswalk and multiply ``measures`` by the weight, ready for summing.

        The result has the series keys, the loads' ``keep_cols``, the area columns and the measures;
        ``ports`` is split in two by :func:`~loadloom.functions.curves.split_port_parts`. If any key
        has high fan-out, both sides are pre-aggregated to avoid a many-to-many join explosion on
        hot keys. Duplicate weights and port counts are counted rather than summed, so each product
        is the same as it would be without pre-aggregation.
        """
        keys = list(dict.fromkeys([*SERIES_KEYS, *keep_cols]))
        loads = loads.selectExpr(*(f"`{name}`" for name in [*keys, *measures]))
        loads = loads.filter(all_not_null(SERIES_KEYS))
        port_cols = [name for name in measures if name == "ports"]
        additive_cols = [name for name in measures if name != "ports"]
        weight_expr, count_expr = "weight", "1"
        if not self.few_per_key:
            loads = loads.groupBy(*keys, *port_cols).agg(
                *sum_columns(additive_cols), F.count("*").alias("_rows")
            )
            weight_expr, count_expr = "weight * _repeats", "double(_rows) * _repeats"
        joined = self._paired(loads)
        other_cols = [
            name
            for name in joined.columns
            if name not in [*measures, "_rows", "_repeats"]
        ]
        port_exprs = split_port_parts("weight * ports") if port_cols else {}
        return joined.selectExpr(
            *(f"`{name}`" for name in other_cols),
            *(f"{weight_expr} * {name} AS {name}" for name in additive_cols),
            *(f"{expr} * {count_expr} AS {name}" for name, expr in port_exprs.items()),
        )

    def _paired(self, loads: DataFrame) -> DataFrame:
        lookup_stats = {
            "lookup_bytes": self.size_bytes,
            "few_per_key": self.few_per_key,
        }
        if not self.by_district:
            return lookup_join(loads, self.rows, SERIES_KEYS, **lookup_stats)
        return lookup_join(
            *(
                df.withColumn("_district", F.expr(_DISTRICT_EXPR))
                for df in (loads, self.rows)
            ),
            [*SERIES_KEYS, "_district"],
            **lookup_stats,
            may_broadcast=False,
            dealt_by=["_district", "charge_category"],
        ).drop("_district")


def weighted_loads(
    loads: DataFrame,
    crosswalk: DataFrame,
    area_cols: Sequence[str],
    measures: Sequence[str] = HOURS,
    by_district: bool = False,
) -> DataFrame:
    """Return weighted ``measures`` for joined rows with a non-null area, scenario and year."""
    weights = Weights.of(
        crosswalk.filter(all_not_null(area_cols)), area_cols, by_district
    )
    return weights.apply(
        loads.filter(all_not_null(SCENARIO_YEAR_KEYS)), SCENARIO_YEAR_KEYS, measures
    )


def utility_curves(loads: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sum all charge categories into a 24-hour ``curve`` per utility, scenario and year."""
    weighted = weighted_loads(loads, crosswalk, ["utility_name"])
    return weighted.groupBy(*UTILITY_CURVE_KEYS).agg(sum_hourly_curve().alias("curve"))


def allocation_keys(area_cols: Sequence[str]) -> list[str]:
    """Return the columns that uniquely identify an allocation row."""
    return list(dict.fromkeys([*area_cols, *_CATEGORY_CASE_KEYS]))


def allocate(
    loads: DataFrame,
    crosswalk: DataFrame,
    area_cols: Sequence[str],
    load_id: str = "geoid",
    crosswalk_id: str = "destination_bgrp",
    by_district: bool = False,
) -> DataFrame:
    """Aggregate weighted hourly load and ports by area, category, scenario and year.

    Null grouping values are kept. ``area_cols`` are resolved against the crosswalk first, then the
    loads. Ports are rounded up once per group, so they are not additive across groups. The two ID
    columns must both be strings or both be numeric. For ``by_district``, see :class:`Weights`.
    """
    _validate_join_keys(loads, load_id, crosswalk, crosswalk_id)
    crosswalk_cols = {column.lower() for column in crosswalk.columns}
    load_area_cols = [area for area in area_cols if area.lower() not in crosswalk_cols]
    missing_cols = [
        area
        for area in load_area_cols
        if area.lower() not in map(str.lower, loads.columns)
    ]
    if missing_cols or not area_cols:
        raise MissingColumnsError(
            f"the inputs have no area column {', '.join(missing_cols)}"
        )

    # Use temporary aliases so that any column can be an area column, even an ID or the weight.
    keys = allocation_keys(area_cols)
    aliases = {
        area: f"_area_{n}"
        for n, area in enumerate(keys)
        if area not in _CATEGORY_CASE_KEYS
    }
    loads, crosswalk = (
        df.withColumns(
            {
                alias: F.col(f"`{area}`")
                for area, alias in aliases.items()
                if area in source_cols
            }
            | {canonical_id: F.col(f"`{source_id}`")}
        )
        for df, source_cols, canonical_id, source_id in (
            (loads, load_area_cols, "geoid", load_id),
            (
                crosswalk,
                set(area_cols) - set(load_area_cols),
                "destination_bgrp",
                crosswalk_id,
            ),
        )
    )
    load_aliases = [aliases[area] for area in aliases if area in load_area_cols]
    crosswalk_aliases = [
        alias for alias in aliases.values() if alias not in load_aliases
    ]
    weights = Weights.of(crosswalk, crosswalk_aliases, by_district)
    weighted = weights.apply(
        loads, [*SCENARIO_YEAR_KEYS, *load_aliases], [*HOURS, "ports"]
    )
    group_cols = (F.col(aliases.get(key, key)).alias(key) for key in keys)
    return with_rounded_ports(
        weighted.groupBy(*group_cols).agg(*sum_columns(ADDITIVE_MEASURES))
    )


def aggregate_pairs(joined: DataFrame, area_cols: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`join_crosswalk` into the same result as :func:`allocate`."""
    keys = allocation_keys(area_cols)
    require_columns(joined, [*keys, *HOURS, "ports", "weight"], "the joined table")
    weighted_exprs = {hour: f"weight * {hour}" for hour in HOURS} | split_port_parts(
        "weight * ports"
    )
    totals = (F.expr(f"sum({expr}) AS {name}") for name, expr in weighted_exprs.items())
    weighted = joined.withColumn("weight", F.col("weight").cast("double"))
    return with_rounded_ports(
        weighted.groupBy(*(f"`{key}`" for key in keys)).agg(*totals)
    )


def with_rounded_ports(totals: DataFrame) -> DataFrame:
    """Replace the summed port parts with ``ports``, rounded up."""
    coarse_col, fine_col = PORT_PARTS
    return (
        totals.withColumn(coarse_col, ceil_ports())
        .withColumnRenamed(coarse_col, "ports")
        .drop(fine_col)
    )


def join_crosswalk(
    loads: DataFrame,
    crosswalk: DataFrame,
    load_id: str = "geoid",
    crosswalk_id: str = "destination_bgrp",
) -> DataFrame:
    """Inner-join loads to the crosswalk without applying weights. Load columns come first.

    Crosswalk columns with conflicting names get the suffix ``_1``.
    """
    _validate_join_keys(loads, load_id, crosswalk, crosswalk_id)
    left = loads.withColumns({"_id": F.col(load_id), "_type": F.col("charge_category")})
    right = crosswalk.withColumns(
        {"_id": F.col(crosswalk_id), "_type": F.col("charger_type")}
    )

    output_cols = loads.columns
    for name in crosswalk.columns:
        while name.lower() in map(str.lower, output_cols):
            name += "_1"
        output_cols = [*output_cols, name]
    right = right.toDF(*output_cols[len(loads.columns) :], "_id", "_type")
    return lookup_join(left, right, ["_id", "_type"]).drop("_id", "_type")


def _validate_join_keys(
    loads: DataFrame, load_id: str, crosswalk: DataFrame, crosswalk_id: str
) -> None:
    require_columns(loads, [load_id, "charge_category"], "the load table")
    require_columns(crosswalk, [crosswalk_id, "charger_type"], "the crosswalk")
    validate_join_key_types(loads, load_id, crosswalk, crosswalk_id)
