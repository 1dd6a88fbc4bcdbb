"""Schema inspection of wide sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import NumericType, StructType


class NoMeasuresError(ValueError):
    """Raised when a wide source has no numeric column left to treat as a series."""


def detect_measures(schema: StructType, exclude: Iterable[str] = ("date", "series_type")) -> list[str]:
    """Numeric columns not excluded, in source order.

    Names are compared with ``exclude`` after trimming and lower-casing. Integer,
    floating and decimal columns count; booleans, strings, dates and timestamps
    never do. Raises :class:`NoMeasuresError` when nothing is left.
    """
    excluded = {name.strip().lower() for name in exclude}
    measures = [
        field.name
        for field in schema.fields
        if isinstance(field.dataType, NumericType) and field.name.strip().lower() not in excluded
    ]
    if not measures:
        raise NoMeasuresError(
            f"no numeric measure columns found; columns are {schema.fieldNames()}, "
            f"excluded {sorted(excluded)}"
        )
    return measures


def series_name(column_name: str) -> str:
    """The series key for a measure column: its name trimmed and lower-cased."""
    return column_name.strip().lower()
