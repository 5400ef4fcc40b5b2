"""Numeric column expressions: lenient parsing, missing markers and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_whitespace

# Trimmed texts that stand for a missing reading in hourly weather files.
MISSING_MARKERS = ["-999", "-999.0", "", "nan", "NaN", "None"]


# A decimal number or infinity. A cast alone also takes suffixed literals such as '1d'.
NUMBER = r"(?i)^[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf(inity)?)$"


def lenient_double(c: Column) -> Column:
    """Text to double; unparsable text and NaN give null."""
    return _number(strip_whitespace(c))


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def reading(c: Column, markers: list[str] | None = None) -> Column:
    """A measured value: missing markers, unparsable text and NaN become null.

    Markers match the trimmed text exactly, so '-999.00' stays a number.
    """
    markers = MISSING_MARKERS if markers is None else markers
    trimmed = strip_whitespace(c)
    return F.when(trimmed.isin(markers), F.lit(None).cast("double")).otherwise(_number(trimmed))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator / denominator rounded half away from zero; null when the denominator is 0.

    Scaling, rounding to a whole number and scaling back keeps the result
    equal to decimal rounding of the printed ratio.
    """
    scale = float(10**places)
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(F.round(ratio * scale, 0) / scale)
