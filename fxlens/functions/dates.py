"""Date expressions: strict day parsing, date normalising and report labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A day written as four-digit year, two-digit month and two-digit day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for any other text or an unreal day."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def midnight(date: Column) -> Column:
    """The date as a timestamp at midnight without zone."""
    return date.cast("timestamp_ntz")


def date_label(date: Column, pattern: str = "MM/dd") -> Column:
    """Month/day text for chart annotation, such as ``03/07``."""
    return F.date_format(date, pattern)


def normalize_date(df: DataFrame, column: str = "date") -> DataFrame:
    """``column`` as a DATE, whether it holds a date, a timestamp or ``yyyy-MM-dd`` text.

    A date column is left untouched, so the Parquet path keeps its plan. Text
    that is not a real day written ``yyyy-MM-dd`` fails the job, as an ANSI
    cast does, rather than silently becoming NULL; a NULL stays NULL.
    """
    kind = df.schema[column].dataType
    if isinstance(kind, T.DateType):
        return df
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return df.withColumn(column, F.to_date(F.col(column)))
    if isinstance(kind, T.StringType):
        text = F.col(column)
        day = read_day(text)
        checked = F.when(text.isNull() | day.isNotNull(), day).otherwise(
            F.raise_error(F.concat(F.lit("not a yyyy-MM-dd day: "), text))
        )
        return df.withColumn(column, checked)
    raise TypeError(f"{column} has type {kind.simpleString()}, not a date, timestamp or text")
