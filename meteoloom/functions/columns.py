"""Column-level helpers.

Rounding: every published 2-place figure is taken to 9 decimals first and
then rounded half away from zero. A double such as 1.005 is stored as
1.00499999...; rounding the binary value directly would give 1.0 in one
engine and 1.01 in another. Going through ``decimal(28,9)`` makes the result
independent of the last bits of a floating-point sum, so windows summed in a
different order still publish the same number.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NINE_PLACES = "decimal(28,9)"
TWO_PLACES_SCALE = 2


def to_nine_places(c: Column) -> Column:
    """The value as an exact decimal with 9 places (half away from zero)."""
    return c.cast(NINE_PLACES)


def round2(c: Column) -> Column:
    """Round to 2 places via 9 decimals, halves away from zero, as a double."""
    return F.round(to_nine_places(c), TWO_PLACES_SCALE).cast("double")


def is_usable(prefix: str = "") -> Column:
    """A raw row is usable when it has a mean, or both a maximum and a minimum."""
    return F.col(f"{prefix}temperature_mean").isNotNull() | (
        F.col(f"{prefix}temperature_max").isNotNull() & F.col(f"{prefix}temperature_min").isNotNull()
    )


def weather_id(city: str = "city", day: str = "weather_date") -> Column:
    """Series key: the city, a pipe and the ISO date. NULL if either is NULL."""
    return F.concat(F.col(city), F.lit("|"), F.date_format(F.col(day), "yyyy-MM-dd"))


@F.pandas_udf(T.StringType())
def _canonical(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def canonical_name(c: Column) -> Column:
    """NFC form, outer white space removed, lower-cased by the Unicode mapping.

    Spark has no Unicode normalisation built in, so this one step runs as an
    Arrow-batched pandas function over the (small) name column.
    """
    return _canonical(c)
