"""Feature assembly and min-max scaling for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import all_finite, finite_or_null


def assemble(
    df: DataFrame, columns: Sequence[str], as_vector: bool = False
) -> DataFrame:
    """Add ``features`` (the values of ``columns``, in order) and ``invalid_columns``.

    Rows with a null, NaN or infinite value get null features and the names of the invalid columns.
    With ``as_vector``, the features are a Spark ML vector rather than an array.
    """
    features = array_to_vector(F.array(*columns)) if as_vector else F.array(*columns)
    invalid_columns = F.array(
        *(F.when(finite_or_null(name).isNull(), name) for name in columns)
    )
    return df.withColumns(
        {
            "features": F.when(all_finite(columns), features),
            "invalid_columns": F.array_except(invalid_columns, F.array(F.lit(None))),
        }
    )


@dataclass(frozen=True)
class MinMaxScaling:
    """Scales each column from ``[low, high]`` to ``[0, 1]``. Constant columns map to 0.5."""

    columns: tuple[str, ...]
    lows: tuple[float, ...]
    highs: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaling:
        """Compute each column's min and max over the rows where all ``columns`` are finite."""
        bounds = [
            F.array(*(F.coalesce(agg_fn(name), F.lit(0.0)) for name in columns))
            for agg_fn in (F.min, F.max)
        ]
        lows, highs = df.filter(all_finite(columns)).agg(*bounds).first()
        return cls(tuple(columns), tuple(lows), tuple(highs))

    @property
    def scaled_columns(self) -> list[str]:
        """Names of the columns that :meth:`transform` adds."""
        return [f"{name}_scaled" for name in self.columns]

    def transform(self, df: DataFrame, keep_unusable: bool = False) -> DataFrame:
        """Add the scaled columns. Values outside the fitted range are not clipped to ``[0, 1]``.

        Rows with a non-finite value are dropped. With ``keep_unusable``, they get nulls in the added columns instead.
        """
        is_valid = all_finite(self.columns)
        scaled_exprs = dict(
            zip(self.scaled_columns, map(_scaled, self.columns, self.lows, self.highs))
        )
        if keep_unusable:
            return df.withColumns(
                {name: F.when(is_valid, expr) for name, expr in scaled_exprs.items()}
            )
        return df.filter(is_valid).withColumns(scaled_exprs)

    def restore(self, point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to the original units."""
        return [
            low * (1 - value) + high * value
            for value, low, high in zip(point, self.lows, self.highs)
        ]


def _scaled(name: str, low: float, high: float) -> Column:
    if low == high:
        return F.lit(0.5)
    if math.isinf(high - low):
        return (F.col(name) / 2 - low / 2) / (high / 2 - low / 2)
    return (F.col(name) - low) / (high - low)
