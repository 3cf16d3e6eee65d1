"""Timestamp coercion, shifting and zone conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 forms accepted from text: a date, optionally a time with up to six
# fraction digits, optionally a zone designator (Z or +hh:mm / -hh:mm).
ISO_8601 = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"


def to_timestamp_strict(column: Column) -> Column:
    """ISO-8601 text to a timestamp in the session zone; any other text is null.

    A zone suffix converts the instant; a date alone means midnight. Never
    raises, whatever the ANSI setting.
    """
    return F.when(column.rlike(ISO_8601), F.try_to_timestamp(column))


def normalize_timestamp(df: DataFrame, column: str = "date") -> DataFrame:
    """Coerce a column to a timestamp: text is parsed strictly, a timestamp is kept."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return df
    return df.withColumn(column, to_timestamp_strict(F.col(column).cast("string")))


def shifted(column: Column, hours: int) -> Column:
    """The time plus an exact number of hours, whatever the zone or season."""
    return column + F.make_dt_interval(hours=F.lit(int(hours)))


def local_wall_time(column: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant, as a timestamp without zone.

    Takes a timestamp read in a UTC session; daylight saving is applied.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), column.cast("timestamp_ntz"))


def shift_timestamp(df: DataFrame, column: str = "date", hours: int = 1, zone: str | None = None) -> DataFrame:
    """Move a time column: by a fixed number of hours, or into a zone's wall time."""
    target = local_wall_time(F.col(column), zone) if zone else shifted(F.col(column), hours)
    return df.withColumn(column, target)
