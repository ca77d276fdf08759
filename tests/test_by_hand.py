"""Test reports on small inputs against hand-computed values: ties, nulls and division by zero."""

import pytest

from loadloom.plans import (
    census_places,
    crosswalk_repair,
    demographics,
    load_quality,
    peaks,
    planning,
    rollups,
)
from loadloom.schemas import ESTIMATE_NAMES, INCOME_BRACKETS
from tests.support import assert_same_rows, create_df, table, values

ESTIMATE_CODES = {name: code for code, name in ESTIMATE_NAMES.items()}


def assert_result_rows(result_df, columns: str, *expected_rows: tuple) -> None:
    assert_same_rows(result_df.select(*columns.split()).collect(), expected_rows)


def make_load_curves_df(spark, *rows: tuple):
    """Build load curves from (utility, scenario, year, {hour: kW}) rows; omitted hours are 0."""
    records = [
        (*key, [float(kw_by_hour.get(hour, 0)) for hour in range(24)])
        for *key, kw_by_hour in rows
    ]
    schema = "utility_name string, scenario string, year bigint, curve array<double>"
    return create_df(spark, schema, records)


def loads(spark, *rows: dict):
    """Build a ``load_curves`` table in which omitted hours default to 0 kW."""
    return table(spark, "load_curves", *({"kw": 0.0} | row for row in rows))


def make_utility_crosswalk_df(spark, *rows: dict):
    return table(spark, "utility_crosswalk", *rows)


def places(spark, *rows: dict):
    return table(spark, "place_crosswalk", *rows)


def make_acs_df(spark, name: str, *rows: dict):
    return table(
        spark,
        name,
        *({ESTIMATE_CODES.get(k, k): v for k, v in row.items()} for row in rows),
    )


def test_duplicate_name_counts_include_only_populous_places_in_listed_states(spark):
    place_records = [
        ("01", "Elm city, Aland", "10001"),
        ("01", "Elm CDP, Aland", "2e4"),
        ("01", "Elm town, Aland", "20000"),
        ("02", "Elm city, Bland", "20000"),
        ("02", "Elm CDP, Bland", "10000"),
        ("02", "Elm, Bland", "N/A"),
        ("72", "Elm city, Elsewhere", "20000"),
    ]
    rows = [
        {"state": state, "place": str(n), "name": name, "total_pop": population}
        for n, (state, name, population) in enumerate(place_records)
    ]
    states = [
        {"state_fips": f"0{n}", "state_abbr": 2 * letter}
        for n, letter in zip("123", "ABC")
    ]
    assert_result_rows(
        census_places.count_duplicate_names(
            make_acs_df(spark, "acs_places", *rows),
            table(spark, "state_codes", *states),
        ),
        "state_abbr places repeated_names",
        ("AA", 3, 1),
        ("BB", 1, 0),
        ("CC", 0, 0),
    )


def test_audit_counts_estimates_by_category_and_writes_malformed_values(
    spark, tmp_path
):
    raw_values = [None, " ", "NaN", "12d", "1,234", "-666666666", " 12 ", "1e3", "0"]
    rows = [
        {"state": "01", "place": str(n), "total_pop": raw}
        for n, raw in enumerate(raw_values)
    ]
    report = census_places.audit_estimates(
        make_acs_df(spark, "acs_places", *rows), str(tmp_path)
    )
    assert report.filter("measure = 'total_pop'").first()[-5:] == (2, 3, 1, 3, 1012)
    (output_path,) = tmp_path.iterdir()
    malformed_rows = [("2", "NaN"), ("3", "12d"), ("4", "1,234")]
    assert_result_rows(
        spark.read.parquet(str(output_path)), "place value", *malformed_rows
    )


def test_weights_are_calibrated_to_customer_counts(spark):
    rows = [
        ("a", "North", 0.5),
        ("a", "South", 0.5),
        ("a", "Unknown", 0.5),
        ("b", "North", 0.25),
    ]
    columns = ("destination_bgrp", "utility_name", "weight")
    customers = [("North", 100), ("North", 25), ("South", 75), ("Unknown", -999999)]
    weights = crosswalk_repair.calibrate_weights(
        make_utility_crosswalk_df(spark, *(dict(zip(columns, row)) for row in rows)),
        make_acs_df(
            spark, "acs_block_groups", *({"geoid": g, "total_pop": 100.0} for g in "ab")
        ),
        table(
            spark,
            "service_territories",
            *({"name": n, "customers": c} for n, c in customers),
        ),
        iterations=1,
    )
    # North is scaled by 125 / 75 and South by 75 / 50, then each block group is normalized to 1.
    expected = [
        ("a", "North", 0.5, 10 / 19),
        ("a", "South", 0.5, 9 / 19),
        ("b", "North", 0.25, 1),
    ]
    assert_same_rows(weights.collect(), expected)


def test_tract_rates_use_only_complete_block_groups(spark):
    rows = [
        {
            "geoid": "010010001001",
            "total_pop": 10.0,
            "b01003_001m": 3.0,
            "unemployed": 1.0,
        }
        | {"civilian_labor": 4.0, **dict.fromkeys(INCOME_BRACKETS, 0.0)}
        | {"income_less_10k": 1.0, "income_more_200k": 7.0},
        {
            "geoid": "010010001002",
            "total_pop": 20.0,
            "b01003_001m": 4.0,
            "unemployed": 9.0,
        },
        {"geoid": "010010001003", "b01003_001m": 99.0},
        {
            "geoid": "010010002001",
            "total_pop": 5.0,
            "unemployed": 0.0,
            "civilian_labor": 0.0,
        },
    ]
    assert_result_rows(
        demographics.compute_tract_rates(make_acs_df(spark, "acs_block_groups", *rows)),
        "tract block_groups total_pop total_pop_margin unemployment_rate low_income_share",
        ("01001000100", 3, 30.0, 5.0, 0.25, 0.125),
        ("01001000200", 1, 5.0, None, None, None),
    )


def test_demographics_are_apportioned_by_crosswalk_weight(spark):
    weights = [("a", 0.25), ("a", 0.25), ("b", 1.0), ("unsurveyed", 1.0)]
    crosswalk = make_utility_crosswalk_df(
        spark, *({"destination_bgrp": g, "weight": w} for g, w in weights)
    )
    acs_df = make_acs_df(
        spark, "acs_block_groups", {"geoid": "a", "total_pop": 100.0}, {"geoid": "b"}
    )
    apportioned_df = demographics.apportion_demographics(acs_df, crosswalk)
    assert_result_rows(
        apportioned_df, "block_groups total_pop unemployed", (2, 50, None)
    )


def test_scenario_year_is_missing_only_if_another_series_has_it(spark):
    other_rows = [
        {"geoid": "b", "scenario": "high", "year": 2030},
        {"geoid": None, "year": 2035},
    ]
    assert_result_rows(
        load_quality.find_missing_scenario_years(
            loads(spark, *({"geoid": g} for g in "aab"), *other_rows)
        ),
        "geoid scenario year cases_delivered",
        ("a", "high", 2030, 1),
    )


def test_valley_fill_shifts_home_charging_off_peak(spark):
    loads_df = loads(
        spark,
        {"h18": 46.0},
        {"charge_category": "work_l2", "h18": 10.0},
        {"year": 2030, "h18": 48.0},
    )
    assert_result_rows(
        peaks.valley_fill(
            loads_df, make_utility_crosswalk_df(spark, {}, {"charger_type": "work_l2"})
        ),
        "year peak_kw flexible_kwh fill_level_kw managed_peak_kw",
        (2025, 56, 46, 2, 10),
        (2030, 48, 48, 2, 2),
    )


def test_duration_rank_breaks_ties_by_hour(spark):
    hourly_df = peaks.explode_to_hourly_rows(
        make_load_curves_df(spark, ("U", "base", 2025, {1: 5, 2: 7, 3: 5}))
    )
    actual = values(hourly_df, "hour", "cumulative_kwh", "duration_rank")
    assert actual[:4] == [(0, 0, 4), (1, 5, 2), (2, 12, 1), (3, 17, 3)]
    assert actual[4:] == [(hour, 17, hour + 1) for hour in range(4, 24)]


def test_diversity_breaks_top_block_group_ties_by_geoid(spark):
    loads_df = loads(
        spark,
        {"geoid": "b", "h1": 4.0},
        {"geoid": "a", "h2": 4.0},
        {"geoid": "b", "year": 2030},
    )
    crosswalk = make_utility_crosswalk_df(
        spark, *({"destination_bgrp": geoid} for geoid in "ab")
    )
    assert_result_rows(
        peaks.compute_block_group_diversity(loads_df, crosswalk),
        "year block_groups peak_kw sum_of_peaks_kw diversity_factor top_geoid",
        (2025, 2, 4, 8, 2, "a"),
        (2030, 1, 0, 0, None, "b"),
    )


def test_category_shares_at_earliest_peak_sum_to_one(spark):
    categories = {
        "home": {"h3": 1.0, "h9": 4.0},
        "work": {"h3": 3.0},
        "idle": {"h3": None},
    }
    loads_df = loads(
        spark,
        *(
            {"charge_category": category} | hours
            for category, hours in categories.items()
        ),
    )
    assert_result_rows(
        peaks.compute_category_peak_shares(
            loads_df,
            make_utility_crosswalk_df(
                spark, *({"charger_type": category} for category in categories)
            ),
        ),
        "charge_category peak_hour kw_at_peak own_peak_kw peak_share coincidence",
        ("home", 3, 1, 4, 0.25, 0.25),
        ("work", 3, 3, 3, 0.75, 1),
        ("idle", 3, 0, 0, 0, None),
    )


def test_peak_window_and_ramp_wrap_past_midnight(spark):
    overnight_load = {22: 1, 23: 1, 0: 6, 1: 4, 12: 4}
    curves_df = make_load_curves_df(
        spark, ("Night", "base", 2025, overnight_load), ("Idle", "base", 2025, {})
    )
    assert_result_rows(
        peaks.find_peak_window_and_ramp(curves_df),
        "utility_name window_start window_kwh window_share ramp_hour ramp_kw",
        ("Night", 22, 12, 0.75, 0, 5),
        ("Idle", 0, 0, None, 0, 0),
    )


def test_scenario_deltas_with_nonzero_zero_and_missing_baseline(spark):
    base_rows = [("U", "base", 2025, {2: 4}), ("U", "base", 2030, {})]
    high_rows = [("U", "high", year, {2: 1, 5: 3, 7: 2}) for year in (2025, 2030, 2035)]
    assert_result_rows(
        planning.compute_scenario_deltas(
            make_load_curves_df(spark, *base_rows, *high_rows)
        ),
        "year peak_kw base_peak_kw peak_ratio energy_change_kwh widest_gap_hour widest_gap_kw",
        (2025, 3, 4, 0.75, 2, 2, -3),
        (2030, 3, 0, None, 6, 5, 3),
        (2035, 3, None, None, None, None, None),
    )


def test_peak_trend_requires_two_positive_peaks(spark):
    peaks_by_utility = {
        "Doubling": {2025: 1, 2027: 4, 2030: 32, 2035: 0},
        "Once": {2025: 1, 2030: 0},
    }
    rows = [
        (name, "base", year, {0: kw})
        for name, peaks_by_year in peaks_by_utility.items()
        for year, kw in peaks_by_year.items()
    ]
    assert_result_rows(
        planning.fit_peak_trend(make_load_curves_df(spark, *rows)),
        "utility_name points annual_factor target_year forecast_peak_kw",
        ("Doubling", 3, 2.0, 2035, 1024.0),
    )


def test_peak_equal_to_headroom_is_not_an_overload(spark):
    curves_by_year = {2025: {0: 500}, 2030: {0: 600, 1: 501, 2: 500}, 2035: {0: 900}}
    rows = [
        (name, "base", year, curve)
        for name in "ABC"
        for year, curve in curves_by_year.items()
    ]
    features = [
        ("A", 1.0, 0.75),
        ("A", 1.0, 0.75),
        ("A", 9.0, -999999.0),
        ("B", 2.0, 1.0),
    ]
    columns = ("name", "capacity_mw", "peak_mw")
    territories = table(
        spark, "service_territories", *(dict(zip(columns, row)) for row in features)
    )
    assert_result_rows(
        planning.find_first_overload(make_load_curves_df(spark, *rows), territories),
        "utility_name headroom_kw first_year shortfall_kw hours_over",
        ("A", 500, 2030, 100, 2),
        ("B", 1000, None, None, None),
    )


def test_intermediate_years_are_interpolated_per_hour(spark):
    curves_df = make_load_curves_df(
        spark, ("U", "base", 2025, {0: 6}), ("U", "base", 2028, {1: 6})
    )
    assert_result_rows(
        planning.interpolate_annual_curves(curves_df),
        "year is_modeled h0 h1 peak_kw",
        (2025, True, 6, 0, 6),
        (2026, False, 4, 2, 4),
        (2027, False, 2, 4, 4),
        (2028, True, 0, 6, 6),
    )


def test_new_ports_count_only_growth_above_running_max(spark):
    ports_by_year = {2025: 3, 2027: 16, 2030: None, 2035: 19}
    loads_df = loads(
        spark,
        *({"year": year, "ports": ports} for year, ports in ports_by_year.items()),
    )
    assert_result_rows(
        planning.compute_new_ports_by_year(
            loads_df, make_utility_crosswalk_df(spark, {"weight": 0.5})
        ),
        "year ports new_ports previous_year annual_growth",
        (2025, 2, 2, None, None),
        (2027, 8, 6, 2025, 1.0),
        (2030, 0, 0, 2027, None),
        (2035, 10, 2, 2030, None),
    )


def test_each_census_level_sums_to_national_total(spark):
    geoids = [
        "010010001001",
        "010010001001",
        "010010002001",
        "020010001001",
        "10010001001",
    ]
    assert_result_rows(
        rollups.aggregate_by_census_level(
            loads(spark, *({"geoid": geoid, "h0": 2.0} for geoid in geoids))
        ),
        "level area_code block_groups ports h0",
        ("tract", "01001000100", 1, 2, 4),
        ("tract", "01001000200", 1, 1, 2),
        ("tract", "02001000100", 1, 1, 2),
        ("county", "01001", 2, 3, 6),
        ("county", "02001", 1, 1, 2),
        ("state", "01", 2, 3, 6),
        ("state", "02", 1, 1, 2),
        ("nation", "all", 3, 4, 8),
    )


def test_subtotals_recompute_ports_and_peaks(spark):
    loads_df = loads(spark, {"h0": 4.0}, {"charge_category": "work_l2", "h1": 8.0})
    null_place_row = {"charger_type": "work_l2", "place_name": None, "weight": 0.25}
    assert_result_rows(
        rollups.compute_place_subtotals(
            loads_df, places(spark, {"weight": 0.25}, null_place_row)
        ),
        "level place_name ports energy_kwh peak_kw",
        *((level, "Alder", 1, 1, 1) for level in ("category", "place")),
        *((level, None, 1, 2, 2) for level in ("category", "place")),
        *((level, None, 1, 3, 2) for level in ("state", "total")),
    )


def test_place_load_is_split_across_utilities_using_both_weights(spark):
    utility_crosswalk = make_utility_crosswalk_df(
        spark,
        *[{"weight": 0.125}] * 2,
        {"utility_name": "South", "weight": 0.75},
        {"utility_name": None},
    )
    assert_result_rows(
        rollups.allocate_by_place_and_utility(
            loads(spark, {"h0": 16.0, "h1": 8.0}),
            places(spark, {"weight": 0.5}),
            utility_crosswalk,
        ),
        "utility_name energy_kwh peak_kw place_share",
        ("North", 3, 2, 0.25),
        ("South", 9, 6, 0.75),
    )


@pytest.mark.parametrize(("kw", "shares"), [(8.0, (0.5, 0.25)), (-8.0, (None, None))])
def test_top_places_break_ties_by_name(spark, kw, shares):
    weights = {"Cedar": 0.5, "Birch": 0.25, "Alder": 0.25}
    crosswalk = places(
        spark, *({"place_name": name, "weight": w} for name, w in weights.items())
    )
    expected_places = ("Cedar", "Alder") if kw > 0 else ("Alder", "Birch")
    assert_result_rows(
        rollups.find_top_places_by_peak(loads(spark, {"h0": kw}), crosswalk, places=2),
        "position place_name energy_share",
        *zip((1, 2), expected_places, shares),
    )
