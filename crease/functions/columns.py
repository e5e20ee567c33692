"""Column expressions: exact rounding, safe ratios, label names and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import LABEL_NAMES

# A decimal number written as text: optional sign, at least one digit, at most one point
# before, between or after the digits, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def pct_half_up(wins: Column, total: Column) -> Column:
    """100 * wins / total rounded half up to 2 decimals on the exact fraction.

    Integer arithmetic avoids the binary error of rounding a double: 23 of 160 is 14.38.
    NULL when total is 0 or NULL.
    """
    wins = wins.cast("long")
    total = total.cast("long")
    hundredths = F.when(total > 0, F.floor((F.lit(20000) * wins + total) / (F.lit(2) * total)))
    return (hundredths.cast("long") / F.lit(100.0)).cast("double")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(numerator.cast("double") / denominator)


def label_name(label: Column) -> Column:
    """'Team1 Win' for 1, 'Team2 Win' for 0, NULL otherwise."""
    return (F.when(label == 1, F.lit(LABEL_NAMES[1]))
            .when(label == 0, F.lit(LABEL_NAMES[0])))


def probability_decimal(probability: Column) -> Column:
    """A probability stored as decimal(6,4): rounded half up from its shortest decimal text."""
    exact = probability.cast("string").try_cast("decimal(38,18)")
    return F.round(exact, 4).cast("decimal(6,4)")


def numeric_text_to_double(text: Column) -> Column:
    """The value of a decimal number written as text, surrounding white space ignored, else NULL.

    'abc', 'true', 'NaN' and '.' give NULL; '4.5', '5.', '.5' and ' 7 ' convert.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))


def probability_bin(probability: Column, bins: int = 10) -> Column:
    """Bin index floor(bins * p), capped at bins - 1 and floored at 0."""
    raw = F.floor(probability * F.lit(bins)).cast("int")
    return F.greatest(F.least(raw, F.lit(bins - 1)), F.lit(0))
