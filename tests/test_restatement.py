"""Check the restated allocation against hand-computed values."""

from datetime import timedelta

from loadloom.plans.restatement import RESULT_NAME, run_restatement
from tests.shapes import box, wkb
from tests.support import NOON, table, values

MAPPED = "010010001001"
UNMAPPED = "010010001002"
MISSPELT = "010010009001"


def test_restatement_reports_changes_from_load_cleaning_and_crosswalk_repair(
    spark, tmp_path
):
    # The duplicate rows, truncated geoid and misspelt utility name are intentional.
    inputs = {
        "load_curves": [
            {},
            {"landed_at": NOON + timedelta(days=2)},
            {"year": 2027, "geoid": MAPPED[1:]},
            {"year": 2028, "geoid": UNMAPPED},
            {"year": 2029, "geoid": MISSPELT},
            {"year": 2030, "h5": 3.0},
            {"year": 2030, "folder": "pilot"},
            {"year": None, "h0": None},
        ],
        "utility_crosswalk": [
            {},
            {"destination_bgrp": MISSPELT, "utility_name": "Nortth"},
        ],
        "block_group_shapes": [
            {"geoid": geoid, "geometry": wkb([[box(x, 0, x + 1, 1)]])}
            for x, geoid in enumerate([MAPPED, UNMAPPED])
        ],
        "service_territories": [{"name": "North"}],
    }
    for name, rows in inputs.items():
        table(spark, name, *rows).write.parquet(f"{tmp_path}/{name}.parquet")
    published_path = tmp_path / "out/full_results.parquet"
    published_path.mkdir(parents=True)

    changes_df = run_restatement(spark, str(tmp_path), f"{tmp_path}/out")
    assert values(changes_df.drop("charge_category", "scenario")) == [
        ("North", None, "removed", 23, None, 1, None, 1, None),
        ("North", 2025, "changed", 48, 24, 2, 1, 2, 1),
        *[
            ("North", year, "added", None, 24, None, 1, None, 1)
            for year in (2027, 2028, 2029)
        ],
        ("North", 2030, "unchanged", 26, 26, 3, 3, 1, 1),
        ("Nortth", 2029, "removed", 24, None, 1, None, 1, None),
    ]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/validated_loads/verdict=quarantine"
    )
    assert values(quarantine_df, "outcome") == [("missing_key",)]
    restated_df = spark.read.parquet(f"{tmp_path}/out/{RESULT_NAME}")
    assert (
        values(restated_df, "5", "ports") == [(1, 1)] * 4 + [(3, 1)]
        and published_path.exists()
    )
