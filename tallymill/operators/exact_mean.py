"""Exact means of decimal numbers of any magnitude or precision.

Rounding a floating-point mean mishandles exact ties, and decimal types have a fixed range. Each number is therefore
split into limbs: integers of up to 18 digits, scaled by a power of ten. Limbs are summed per power, which also works
in streaming queries, and only those few sums are combined in arbitrary precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.shipping import ship_package

_LIMB_DIGITS = 18

# No sum has this many digits, so a sum below a larger exponent gap can only break rounding ties.
_MAX_EXPONENT_GAP = 60

# A finite number with an exponent beyond this limit is zero or negligible.
_EXPONENT_LIMIT = 10**18


def explode_limbs(df: DataFrame, number: Column) -> DataFrame:
    """Explode ``number``, a finite double or its string form, into one row per limb. A null yields one row.

    Adds the zero-based limb index ``piece`` and the limb's ``digits`` and ``power``.
    """
    text = F.col("number_text")
    mantissa = F.substring_index(text, "e", 1)
    exponent = F.when(
        text.contains("e"), F.substring_index(text, "e", -1).try_cast("long")
    ).otherwise(0)
    exponent = F.when(
        exponent.between(-_EXPONENT_LIMIT, _EXPONENT_LIMIT), exponent
    ).otherwise(-_EXPONENT_LIMIT)
    scale = F.when(
        mantissa.contains("."), F.length(F.substring_index(mantissa, ".", -1))
    ).otherwise(0)
    parsed_df = df.withColumn(
        "number_text", F.lower(number.cast("string"))
    ).withColumns(
        {
            "all_digits": F.replace(F.ltrim(mantissa, F.lit("+-")), F.lit(".")),
            "lowest_power": exponent - scale,
        }
    )
    length = F.length("all_digits")
    offset = F.col("piece") * _LIMB_DIGITS
    last_limb_index = F.coalesce(((length - 1) / _LIMB_DIGITS).cast("int"), F.lit(0))
    limbs_df = parsed_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_limb_index))
    )
    digits = F.right(F.left("all_digits", length - offset), F.lit(_LIMB_DIGITS)).cast(
        "long"
    )
    signed_digits = F.when(text.startswith("-"), -digits).otherwise(digits)
    power = F.col("lowest_power") + offset
    return limbs_df.select(
        *df.columns, "piece", signed_digits.alias("digits"), power.alias("power")
    )


def sum_limbs() -> Column:
    """Return an aggregate that sums the limbs of one ``power``, using a decimal wide enough to avoid overflow."""
    return F.sum(F.col("digits").cast("decimal(28,0)"))


def with_rounded_mean(
    df: DataFrame, output_col: str, sums: Column, count: Column, places: int
) -> DataFrame:
    """Add the mean of ``count`` numbers from their ``(power, sum of digits)`` array, rounded half to even."""
    ship_package(df.sparkSession)
    return df.withColumn(
        output_col,
        F.udf(rounded_mean, "double", useArrow=False)(sums, count, F.lit(places)),
    )


def rounded_mean(sums: Sequence[tuple], count: int, places: int) -> float | None:
    """Compute the rounded mean from limb sums. See :func:`with_rounded_mean`."""
    if not count:
        return None
    total = Fraction(0)
    exponent_shift = 0
    min_power = -places - 1
    for power, digits in sorted(
        (tuple(entry) for entry in sums if entry[1]), reverse=True
    ):
        exponent_shift += max(min_power - power - _MAX_EXPONENT_GAP, 0)
        min_power = min(min_power, power)
        total += int(digits) * Fraction(10) ** (power + exponent_shift)
    return float(round(total / count, places))
