"""Readers that validate input tables against their declared schemas before processing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loadloom.schemas import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Validate that ``df`` has all of ``columns`` (case-insensitive) and return it."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df


def conform_to_schema(df: DataFrame, schema: dict[str, str], source: str) -> DataFrame:
    """Select the columns in ``schema``, applying their declared casing and data types."""
    require_columns(df, schema, source)
    actual_fields = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    select_exprs = []
    for name, dtype in schema.items():
        actual_name, actual_dtype = actual_fields[name.lower()]
        expr = (
            f"`{actual_name}`"
            if actual_dtype == dtype
            else f"CAST(`{actual_name}` AS {dtype})"
        )
        select_exprs.append(f"{expr} AS `{name}`")
    return df.selectExpr(*select_exprs)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in :data:`loadloom.schemas.TABLE_SCHEMAS`."""
    path = get_table_path(data_dir, table)
    return conform_to_schema(spark.read.parquet(path), TABLE_SCHEMAS[table], path)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few file splits across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )
