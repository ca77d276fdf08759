"""Expressions for daily load curves, stored as columns ``h0`` to ``h23`` or a 24-element array."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.schemas import HOURS

PORT_PARTS = ["ports_coarse", "ports_fine"]
_PORT_SCALE = 2**20


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def row_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return F.expr(" + ".join(columns))


def positive_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns. Selecting it keeps only rows with a positive sum.

    A plain filter is equivalent, but the optimizer infers 2^n constraints from a filter over n
    aliased or cast columns.
    """
    total = row_sum(columns)
    return F.explode(F.when(total > 0, F.array(total)))


def row_energy_kwh() -> Column:
    """Return a load row's daily energy in kWh, treating null hours as 0."""
    return row_sum(f"coalesce({hour}, 0D)" for hour in HOURS)


def energy_and_peak() -> tuple[Column, Column]:
    """Return ``energy_kwh`` and ``peak_kw`` for a row with no null hours."""
    return row_sum(HOURS).alias("energy_kwh"), F.greatest(*HOURS).alias("peak_kw")


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, which is null if there are no values."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def sum_columns_or_zero(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, defaulting to 0 if there are no values."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def sum_hourly_curve() -> Column:
    """Aggregate the hour columns into an array of sums, treating null hours as 0."""
    return F.expr(
        "array(" + ", ".join(f"coalesce(sum({hour}), 0D)" for hour in HOURS) + ")"
    )


def hours_to_curve() -> Column:
    """Combine a row's hour columns into an array."""
    return F.expr(f"array({', '.join(HOURS)})")


def curve_to_hours(curve: str) -> list[Column]:
    """Expand a 24-element array into hour columns."""
    return [F.expr(f"{curve}[{hour}] AS {name}") for hour, name in enumerate(HOURS)]


def curve_energy_kwh(curve: str) -> Column:
    """Return a curve's daily energy in kWh."""
    return F.expr(f"aggregate({curve}, 0D, (kwh, kw) -> kwh + kw)")


def peak_hour(curve: str) -> Column:
    """Return the earliest hour at which a curve reaches its maximum."""
    return F.expr(f"int(array_position({curve}, array_max({curve})) - 1)")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def split_port_parts(ports: str) -> dict[str, str]:
    """Split fractional port counts into a multiple of 2^-20 and a residual, to sum separately.

    Port totals are rounded up, so a last-bit floating-point error in a plain sum can add a whole
    port, depending on row order. Each part has enough spare precision to sum exactly at realistic
    data sizes, which makes the total independent of aggregation order.
    """
    coarse = f"(rint({ports} * {_PORT_SCALE}) / {_PORT_SCALE})"
    return dict(zip(PORT_PARTS, [coarse, f"nanvl({ports} - {coarse}, 0D)"]))


def ceil_ports() -> Column:
    """Round up the sum of the :func:`split_port_parts` columns, as a double to preserve NaN."""
    total = f"({' + '.join(PORT_PARTS)})"
    return F.expr(f"IF(abs({total}) < {2**53}, double(ceil({total})), {total})")
