"""Column expressions for typed trip measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock minutes between two timestamps, ignoring time zones."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 60
