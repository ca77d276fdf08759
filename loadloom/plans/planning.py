"""Planning reports on each utility's charging load across modelled years and scenarios."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.curves import (
    PORT_PARTS,
    curve_to_hours,
    curve_energy_kwh,
    peak_hour,
    safe_ratio,
    sum_columns_or_zero,
    ceil_ports,
)
from loadloom.operators.allocation import utility_curves, weighted_loads
from loadloom.plans.peaks import read_utility_loads
from loadloom.schemas import UTILITY_CURVE_KEYS
from loadloom.sources.tables import read_table

_UTILITY_SCENARIO_KEYS = ["utility_name", "scenario"]


def compute_scenario_deltas(
    curves: DataFrame, base_scenario: str = "base"
) -> DataFrame:
    """Compare curves to ``base_scenario`` by utility and year; deltas are null if it is missing."""
    is_base = F.col("scenario") == base_scenario
    utility_year_window = Window.partitionBy("utility_name", "year")
    base_curve = F.first(F.when(is_base, F.col("curve")), ignorenulls=True).over(
        utility_year_window
    )
    deltas = (
        curves.withColumn("base", base_curve)
        .filter(~is_base)
        .withColumn(
            "gap", F.expr("zip_with(curve, base, (kw, base_kw) -> kw - base_kw)")
        )
        .withColumn("width", F.expr("transform(gap, kw -> abs(kw))"))
    )
    return deltas.select(
        *UTILITY_CURVE_KEYS,
        F.array_max("curve").alias("peak_kw"),
        F.array_max("base").alias("base_peak_kw"),
        safe_ratio(F.array_max("curve"), F.array_max("base")).alias("peak_ratio"),
        (curve_energy_kwh("curve") - curve_energy_kwh("base")).alias(
            "energy_change_kwh"
        ),
        peak_hour("width").alias("widest_gap_hour"),
        F.get("gap", peak_hour("width")).alias("widest_gap_kw"),
    )


def compute_new_ports_by_year(loads: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute required ports, new ports and annual growth, assuming ports are never retired."""
    series_keys = ["utility_name", "charge_category", "scenario"]
    required_ports = (
        weighted_loads(loads, crosswalk, ["utility_name"], ["ports"])
        .groupBy(*series_keys, "year")
        .agg(*sum_columns_or_zero(PORT_PARTS))
        .select(*series_keys, "year", ceil_ports().cast("bigint").alias("ports"))
    )
    year_window = Window.partitionBy(*series_keys).orderBy("year")
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    ports = F.col("ports")
    previous_ports = F.lag("ports").over(year_window)
    previous_year = F.lag("year").over(year_window)
    installed_ports = F.greatest(F.max("ports").over(prior_years_window), F.lit(0))
    growth_factor = F.pow(
        safe_ratio(ports, previous_ports), 1 / (F.col("year") - previous_year)
    )
    return required_ports.withColumns(
        {
            "new_ports": F.greatest(ports - installed_ports, F.lit(0)),
            "previous_year": previous_year,
            "annual_growth": F.when(ports > 0, growth_factor - 1),
        }
    )


def interpolate_annual_curves(curves: DataFrame) -> DataFrame:
    """Linearly interpolate hourly load for each year between a utility's modelled years."""
    year_window = Window.partitionBy(*_UTILITY_SCENARIO_KEYS).orderBy("year")
    intervals = curves.withColumns(
        {
            "next_curve": F.lead("curve").over(year_window),
            "span": F.coalesce(
                F.lead("year").over(year_window) - F.col("year"), F.lit(1)
            ),
        }
    )
    interpolation_sql = "zip_with(curve, next_curve, (kw, next_kw) -> kw + (next_kw - kw) * step / span)"
    annual_curves = intervals.selectExpr(
        "*", "explode(sequence(0L, span - 1)) AS step"
    ).selectExpr(
        *_UTILITY_SCENARIO_KEYS,
        "year + step AS year",
        "step = 0 AS is_modeled",
        f"IF(step = 0, curve, {interpolation_sql}) AS curve",
    )
    return annual_curves.select(
        *UTILITY_CURVE_KEYS,
        "is_modeled",
        *curve_to_hours("curve"),
        F.array_max("curve").alias("peak_kw"),
    )


def compute_utility_headroom(territories: DataFrame) -> DataFrame:
    """Sum each utility's spare capacity in kW over features with non-negative capacity and peak."""
    return (
        territories.filter("name IS NOT NULL AND capacity_mw >= 0 AND peak_mw >= 0")
        .groupBy(F.col("name").alias("utility_name"))
        .agg(F.expr("1000 * sum(capacity_mw - peak_mw) AS headroom_kw"))
    )


def find_first_overload(curves: DataFrame, territories: DataFrame) -> DataFrame:
    """Find the first year peak load exceeds headroom, with the shortfall and overloaded hours."""
    overload_sql = """IF(array_max(curve) > headroom_kw, struct(
        year AS first_year,
        array_max(curve) - headroom_kw AS shortfall_kw,
        size(filter(curve, kw -> kw > headroom_kw)) AS hours_over), NULL)"""
    return (
        curves.join(compute_utility_headroom(territories), "utility_name")
        .groupBy(*_UTILITY_SCENARIO_KEYS, "headroom_kw")
        .agg(F.min(F.expr(overload_sql)).alias("first"))
        .select(*_UTILITY_SCENARIO_KEYS, "headroom_kw", "first.*")
    )


def fit_peak_trend(curves: DataFrame, years_ahead: int = 5) -> DataFrame:
    """Fit a log-linear trend to each utility's positive peaks and extrapolate past the last one."""
    log_peaks = curves.filter(F.array_max("curve") > 0).withColumn(
        "log_peak", F.ln(F.array_max("curve"))
    )
    trends = log_peaks.groupBy(*_UTILITY_SCENARIO_KEYS).agg(
        F.count("*").alias("points"),
        F.regr_slope("log_peak", "year").alias("slope"),
        F.avg("log_peak").alias("mean_log_peak"),
        F.avg("year").alias("mean_year"),
        (F.max("year") + years_ahead).alias("target_year"),
    )
    return trends.filter("points >= 2").selectExpr(
        *_UTILITY_SCENARIO_KEYS,
        "points",
        "exp(slope) AS annual_factor",
        "target_year",
        "exp(mean_log_peak + slope * (target_year - mean_year)) AS forecast_peak_kw",
    )


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each utility's load in every alternative scenario with the base scenario."""
    return compute_scenario_deltas(utility_curves(*read_utility_loads(spark, data_dir)))


def port_buildout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of new ports each utility's area needs between modelled years."""
    return compute_new_ports_by_year(*read_utility_loads(spark, data_dir))


def interpolate_annual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate an hourly curve per utility for every planning year."""
    return interpolate_annual_curves(
        utility_curves(*read_utility_loads(spark, data_dir))
    )


def first_year_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first modelled year in which charging exceeds each utility's spare capacity."""
    curves = utility_curves(*read_utility_loads(spark, data_dir))
    return find_first_overload(
        curves, read_table(spark, data_dir, "service_territories")
    )


def extrapolate_peak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each utility's charging peak five years past the last modelled year."""
    return fit_peak_trend(utility_curves(*read_utility_loads(spark, data_dir)))
