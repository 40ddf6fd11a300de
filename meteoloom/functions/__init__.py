"""Column expressions shared by the operators. All are Spark built-ins, so
they stay inside whole-stage code generation."""

from meteoloom.functions.columns import (
    TWO_PLACES_SCALE,
    canonical_name,
    is_usable,
    round2,
    to_nine_places,
    weather_id,
)

__all__ = [
    "TWO_PLACES_SCALE",
    "canonical_name",
    "is_usable",
    "round2",
    "to_nine_places",
    "weather_id",
]
