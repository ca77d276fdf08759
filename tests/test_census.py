"""Test census places and block groups against Python reference results and handwritten cases."""

import re
from collections import Counter

import pytest

from loadloom.functions import text
from loadloom.operators.census import drop_margin_of_error_columns
from loadloom.plans import boundary_reports, census_places, demographics
from loadloom.plans.common_sql import ENERGY, PLACE_LOAD_JOIN, ROUNDED_UP_PORTS
from loadloom.schemas import ESTIMATE_NAMES
from loadloom.sources.extracts import (
    read_csv_extracts,
    read_place_estimates,
    write_csv_extracts,
)
from loadloom.sources.states import US_STATES
from tests import shapes
from tests.shapes import BOW_TIE, OVERLAPPING_PARTS, SQUARE, parse, wkb
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    run_sql,
    stored,
    table,
    values,
)


def number(raw: str | None) -> float | None:
    try:
        return None if set(raw) - set("0123456789+-.eE ") else float(raw)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def places(odd_dir) -> dict[str, tuple]:
    """Map each geoid to its expected filter outcome, ACS estimates and boundary."""
    listed_states = {row["state_fips"] for row in stored(odd_dir, "state_codes")}
    estimates = {
        row["state"] + row["place"]: row for row in stored(odd_dir, "acs_places")
    }
    boundaries = {row["geoid"]: row for row in stored(odd_dir, "place_boundaries")}

    def run_checks(geoid: str):
        yield geoid[:2] not in listed_states and "unlisted_state"
        yield geoid not in estimates and "no_figures"
        yield number(estimates[geoid]["b01003_001e"]) is None and "bad_population"
        yield number(estimates[geoid]["b01003_001e"]) <= 10000 and "small_population"
        yield geoid not in boundaries and "no_boundary"
        yield boundaries[geoid][
            "lsad"
        ] not in "06 25 28 43 48 57 70".split() and "other_type"
        yield boundaries[geoid]["aland"] <= 2220000 and "small_area"
        yield not shapes.is_valid(
            parse(boundaries[geoid]["geometry"])
        ) and "invalid_geometry"

    failures = {
        geoid: next(filter(None, run_checks(geoid)), None)
        for geoid in {*estimates, *boundaries}
    }
    skipped_states = {
        geoid[:2]
        for geoid, outcome in failures.items()
        if outcome == "invalid_geometry"
    }
    return {
        geoid: (
            outcome or ("state_skipped" if geoid[:2] in skipped_states else "kept"),
            estimates.get(geoid),
            boundaries.get(geoid),
        )
        for geoid, outcome in failures.items()
    }


@pytest.fixture(scope="module")
def prepared(places) -> list[tuple]:
    return [
        (
            *(
                geoid,
                boundary["stusps"],
                boundary["lsad"],
                boundary["aland"],
                boundary["geometry"],
            ),
            re.sub(r"\s+(city|CDP)", "", estimates["name"]).partition(",")[0],
            *(number(estimates[code]) for code in ESTIMATE_NAMES),
            *(estimates["state"], estimates["place"]),
            *(
                shapes.wkt(
                    parse(boundary["geometry"]), multi=6 in boundary["geometry"][1:5]
                ),
                True,
            ),
        )
        for geoid, (outcome, estimates, boundary) in places.items()
        if outcome == "kept"
    ]


def test_prepared_places(spark, odd_dir, prepared):
    assert prepared
    assert_same_rows(
        census_places.prepare_census_places(spark, odd_dir).collect(), prepared
    )


def test_filter_outcomes(spark, odd_dir, places):
    outcomes = collect_as_dict(
        census_places.place_filter_outcomes(spark, odd_dir), "geoid", "outcome"
    )
    assert outcomes == {geoid: place[0] for geoid, place in places.items()}


def test_skipped_states_are_reported(spark, odd_dir, places):
    counts = Counter(
        (boundary["stusps"], outcome)
        for outcome, _, boundary in places.values()
        if boundary
    )
    expected = [
        ("state", state, invalid_count + counts[state, "state_skipped"], invalid_count)
        for (state, outcome), invalid_count in counts.items()
        if outcome == "invalid_geometry"
    ]
    report_df = boundary_reports.invalid_geometry_report(spark, odd_dir)
    assert_same_rows(report_df.filter("layer = 'state'").collect(), expected)


def test_load_per_capita(spark, odd_dir, prepared):
    populations = Counter()
    for place in prepared:
        populations[place[5], place[1]] += place[6]
    allocation_sql = f"""SELECT place_name, place_state, scenario, year,
        coalesce(sum(weight * {ENERGY}), 0), {ROUNDED_UP_PORTS} FROM {PLACE_LOAD_JOIN} GROUP BY ALL"""
    expected = [
        (*key, population, kwh, ports, kwh / population, 1000 * ports / population)
        for *key, kwh, ports in zip(
            *run_sql(odd_dir, allocation_sql).to_pydict().values()
        )
        if (population := populations[key[0], key[1]])
    ]
    assert_same_rows(
        census_places.place_load_per_capita(spark, odd_dir).collect(), expected
    )


def test_thresholds_are_exclusive_and_only_eligible_invalid_geometries_skip_state(
    spark,
):
    cases = {
        "0100001": ("10001", "06", 2220001, SQUARE, "kept"),
        "0100002": ("10000", "06", 2220001, SQUARE, "small_population"),
        "0100003": ("10001", "6", 2220001, BOW_TIE, "other_type"),
        "0100004": ("10001", "25", 2220000, BOW_TIE, "small_area"),
        "0100005": ("1.1e4", "57", 2220001, [], "kept"),
        "0200001": ("10001", "25", 2220001, SQUARE, "state_skipped"),
        "0200002": ("10001", "25", 2220001, OVERLAPPING_PARTS, "invalid_geometry"),
        "7200001": ("10001", "25", 2220001, SQUARE, "unlisted_state"),
    }
    estimates = [
        {"state": g[:2], "place": g[2:], "b01003_001e": c[0]} for g, c in cases.items()
    ]
    boundaries = [
        {"geoid": g, "lsad": c[1], "aland": c[2], "geometry": wkb(c[3])}
        for g, c in cases.items()
    ]
    inputs = (
        table(spark, "acs_places", *estimates),
        table(spark, "place_boundaries", *boundaries),
        create_df(
            spark, "state_fips string, state_name string, state_abbr string", US_STATES
        ),
    )
    outcomes = collect_as_dict(
        census_places.classify_filter_outcomes(*inputs), "geoid", "outcome"
    )
    assert outcomes == {geoid: case[-1] for geoid, case in cases.items()}
    prepared_df, skipped_states_df = census_places.prepare_places(*inputs)
    assert values(prepared_df, "geoid") == [("0100001",), ("0100005",)]
    assert values(skipped_states_df) == [("AK", 2, 1)]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.to_number,
            {
                "12": 12,
                " 12.5 ": 12.5,
                "1e3": 1000,
                "-666666666": -666666666,
                "+.5": 0.5,
            },
        ),
        (
            text.to_number,
            dict.fromkeys(["N/A", "", "NaN", "Infinity", "12d", "1,000", "12\n", None]),
        ),
        (
            text.short_place_name,
            {
                "Kansas City city, Missouri": "Kansas City",
                "Indianapolis city (balance), Indiana": "Indianapolis (balance)",
                "Gilbert town, Arizona": "Gilbert town",
                "Old cityscape  CDP, East, Ohio": "Oldscape",
            },
        ),
        (
            text.restored_block_group_id,
            {
                " 10010001001.0 ": "010010001001",
                "1001000100x": "1001000100x",
                "1.0.0": "1.0",
            },
        ),
        (text.comparable_name, {" Compañía-de  luz & 2. ": "COMPAÑÍA DE LUZ 2"}),
    ],
)
def test_text_cleaning(spark, function, cases):
    df = create_df(spark, "sent string", [(raw,) for raw in cases])
    assert (
        collect_as_dict(df.withColumn("clean", function("sent")), "sent", "clean")
        == cases
    )


def test_margin_of_error_columns_are_dropped_by_suffix(spark):
    df = create_df(
        spark,
        "GEOID string, NAME string, total_pop double, B01003_001M double, xm double",
        [],
    )
    assert drop_margin_of_error_columns(df).columns == ["GEOID", "NAME", "total_pop"]


def test_rerun_overwrites_only_affected_state_partitions(spark, tmp_path):
    def run(name: str, *geoids: str):
        acs_df = table(
            spark, "acs_block_groups", *({"geoid": geoid} for geoid in geoids)
        )
        acs_df.toDF(*map(str.upper, acs_df.columns)).write.parquet(str(tmp_path / name))
        return demographics.run_block_group_demographics(
            spark, str(tmp_path / name), str(tmp_path)
        )

    run("first", "060000000001", "060000000002", "110000000001", "720000000001")
    output_df = run("second", "060000000003")
    assert values(output_df, "state_abbr", "geoid") == [
        ("CA", "060000000003"),
        ("DC", "110000000001"),
    ]
    assert (tmp_path / "block_groups" / "state_abbr=CA").is_dir()


def test_csv_extracts_match_columns_by_header_and_preserve_text(spark, tmp_path):
    names = [
        ' Añasco, "the"\\ city ',
        "two\nlines\r\nand more",
        "#1",
        "null",
        "state",
        " ",
    ]
    rows = [("02", f"{n:05}", name, "") for n, name in enumerate(names)]
    root = str(tmp_path / "my extracts [1]")
    write_csv_extracts(
        create_df(spark, "state string, place string, name string, n string", rows),
        root,
    )
    write_csv_extracts(
        create_df(
            spark, "name string, place string, state string", [("#x", "007", "01")]
        ),
        root,
    )
    expected = [("01", "007", "#x", None), *((*row[:3], None) for row in rows)]
    assert (
        values(read_csv_extracts(spark, root), "state", "place", "name", "n")
        == expected
    )


def test_reads_place_estimates_from_csv(spark, tmp_path):
    acs_df = table(
        spark, "acs_places", {"state": "01", "place": "00124", "b01003_001e": " 012 "}
    )
    write_csv_extracts(acs_df.toDF(*map(str.upper, acs_df.columns)), str(tmp_path))
    assert values(read_place_estimates(spark, str(tmp_path), "csv")) == values(acs_df)


def test_median_income_edge_cases(spark):
    zero_estimates = {code: 0.0 for code in ESTIMATE_NAMES}
    acs_df = table(
        spark,
        "acs_block_groups",
        {**zero_estimates, "geoid": "01001"},
        {**zero_estimates, "geoid": "01002", "b19001_017e": 9.0},
        {**zero_estimates, "geoid": "01003", "b19001_002e": 5.0, "b19001_010e": 5.0},
        {**zero_estimates, "geoid": "01004", "b19001_002e": -1.0},
    )
    assert values(demographics.estimate_median_incomes(acs_df)) == [
        ("01001", 0, None, None),
        ("01002", 9, 16, 200000),
        ("01003", 10, 1, 10000),
    ]
