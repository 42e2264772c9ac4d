"""Numeric expressions shared by cleaning, metrics and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Divisions use ``try_divide``: a zero or NULL divisor gives NULL instead of an
error under ANSI mode, and NaN still propagates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain or exponent-form decimal number: optional sign, digits with an
#: optional fraction (or a bare fraction), optional exponent. NaN, infinity,
#: empty text and decimal commas do not match, nor does a number before a line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Scale of the inverse rate: six decimal places.
INVERSE_SCALE = 1_000_000.0

#: Decimal places of the percent change.
CHANGE_DECIMALS = 4


def read_number(text: Column) -> Column:
    """Text to double after trimming spaces; NULL unless it is a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))


def is_number_text(text: Column) -> Column:
    """True when the trimmed text is a plain or exponent-form decimal number."""
    return F.coalesce(F.trim(text).rlike(NUMBER_PATTERN), F.lit(False))


def inverse_rate(rate: Column) -> Column:
    """``1 / rate`` rounded half-to-even to six places; NULL for a zero rate.

    The quotient is scaled in double arithmetic, rounded to the nearest integer
    with ties to even (``rint``) and unscaled, which is how array libraries round
    to a number of decimals.
    """
    return F.rint(F.try_divide(F.lit(1.0), rate) * F.lit(INVERSE_SCALE)) / F.lit(INVERSE_SCALE)


def change_percent(rate: Column, prev_rate: Column) -> Column:
    """Percent change from the previous rate, rounded half away from zero to 4 places."""
    return F.round(F.try_divide(rate - prev_rate, prev_rate) * F.lit(100.0), CHANGE_DECIMALS)


def z_score(rate: Column, mean: Column, stddev: Column) -> Column:
    """Distance from the frame mean in frame standard deviations; NULL for 0 or NULL."""
    return F.try_divide(rate - mean, stddev)


def is_anomaly(z: Column, threshold: float = 1.5) -> Column:
    """Non-null flag: the score lies strictly beyond +/- threshold.

    Spark orders NaN above every number, so ``NaN > 1.5`` is true; the explicit
    ``isnan`` guard keeps NaN scores unflagged, and NULL scores give false.
    """
    return F.coalesce(~F.isnan(z) & (F.abs(z) > F.lit(float(threshold))), F.lit(False))
