"""Compare reports with DuckDB reference queries on sample data with added nulls and duplicates."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadloom.llm import queries, queries_sql
from tests.support import assert_same_rows

TEXT_COLUMNS = {"documents": "text", "pages": "html"}
QUERY_SQL_PAIRS = [
    (queries.exact_duplicate_report, queries_sql.EXACT_DUPLICATE_REPORT),
    (queries.repeated_passage_report, queries_sql.REPEATED_PASSAGE_REPORT),
    (queries.archive_report, queries_sql.ARCHIVE_REPORT),
]


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Sample data modified so that a third of the rows share one text and some have null text."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, column in TEXT_COLUMNS.items():
        rows = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        duplicate_text = next(row[column] for row in rows if len(row[column]) > 1000)
        for row in rows[::3]:
            row[column] = duplicate_text
        for row in rows[::50]:
            row[column] = None
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("report", "sql"),
    QUERY_SQL_PAIRS,
    ids=[report.__name__ for report, _ in QUERY_SQL_PAIRS],
)
def test_report_matches_reference_sql(spark, data_dir, report, sql):
    with duckdb.connect() as connection:
        for name in TEXT_COLUMNS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        tables = report(spark, data_dir).toArrow(), connection.sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    assert_same_rows(*(zip(*table.to_pydict().values()) for table in tables))
