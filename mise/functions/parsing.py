"""Column functions that type raw export text.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.schema import EXPORT_FIELDS_SCHEMA

# A time field: optional sign, digits, optional fraction. Group 1 is the integer part.
_WHOLE_NUMBER = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# A bare fraction such as ".5" or "-.5": its integer part is zero.
_BARE_FRACTION = r"^[+-]?\.[0-9]+$"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def lenient_long(text: Column) -> Column:
    """Types a time field the forgiving way export files need.

    Surrounding white space is dropped; ``12``, ``12.``, ``12.7`` give 12,
    ``-12.7`` gives -12 (truncated toward zero), ``+5`` gives 5 and ``.5``
    gives 0. Anything else -- empty text, letters, exponents, ``NaN``, values
    outside the 64-bit range -- is NULL rather than an error.
    """
    trimmed = F.regexp_replace(text, _SURROUNDING_SPACE, "")
    whole = F.regexp_extract(trimmed, _WHOLE_NUMBER, 1)
    return (
        F.when(whole != "", whole.try_cast("bigint"))
        .when(trimmed.rlike(_BARE_FRACTION), F.lit(0).cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def empty_to_null(text: Column) -> Column:
    """An empty field, quoted or not, carries no value."""
    return F.when(text != "", text)


def export_fields(line: Column) -> Column:
    """Splits one export line into its five text fields, as a struct.

    Fields split at commas outside double quotes; a quoted field loses its
    quotes and, inside quotes, a backslash makes the next character literal.
    Missing fields are NULL and fields after the fifth are ignored. This is the
    same CSV tokenizer ``spark.read.csv`` uses, applied to a column.
    """
    return F.from_csv(line, EXPORT_FIELDS_SCHEMA, {"mode": "PERMISSIVE"})


def typed_action_columns(fields: Column) -> list[Column]:
    """The five typed action columns from a struct made by :func:`export_fields`."""
    return [
        empty_to_null(fields["video_id"]).alias("video_id"),
        lenient_long(fields["start_text"]).alias("start_time"),
        lenient_long(fields["end_text"]).alias("end_time"),
        empty_to_null(fields["action"]).alias("action"),
        empty_to_null(fields["ingredient"]).alias("ingredient"),
    ]


def split_terms(terms_text: Column) -> Column:
    """Splits a comma-separated search argument into its list of terms.

    Every comma splits; empty pieces at the end are dropped while leading and
    inner empty pieces stay, an empty text is the single term ``''`` and a
    text of commas only has no terms. Terms are neither trimmed nor
    case-folded. A NULL text gives NULL.
    """
    kept = F.regexp_replace(terms_text, ",+$", "")
    return (
        F.when(terms_text == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, ",", -1))
    )
