"""Splitting and checking delivered CSV records with Spark's regex functions.

Records follow the PostgreSQL CSV rules: commas separate fields; a field that
opens with a double quote runs to its closing quote and a doubled quote inside
stands for one; an unquoted empty field is NULL and a quoted empty field is an
empty string.  Everything here runs inside the JVM, so a record is split and
checked without leaving whole-stage code generation more than needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a quoted field with doubled quotes inside, or unquoted text
# without commas or quotes.  Repeats are possessive: they take no stack, so a
# field may be of any length.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A whole record made of such fields.
_WELL_FORMED = "^" + _FIELD + "(?:," + _FIELD + r")*+\z"
# Each field with the separator before it; the record is split with a comma
# put in front, so that every match starts with a comma and none is empty.
_EACH_FIELD = r",(" + _FIELD + ")"

# Exact text forms accepted by the source table's column types.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# 32 hex digits, a hyphen allowed after any group of four, optionally braced.
_UUID_BODY = r"[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}"
UUID_TEXT = r"^(\{" + _UUID_BODY + r"\}|" + _UUID_BODY + r")\z"


def split_fields(record: Column) -> Column:
    """Split a record into its raw field tokens, quotes still in place.

    A record that does not follow the quoting rules yields NULL, which callers
    treat as a record that does not split into the expected fields.  Use
    ``field`` to take one field's value from the tokens.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_EACH_FIELD), 1)
    return F.when(record.rlike(_WELL_FORMED), tokens)


def field(tokens: Column, i: int) -> Column:
    """Value of field ``i`` (from 0): NULL for unquoted empty, quotes removed."""
    t = F.get(tokens, i)
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(t.startswith('"'), F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"'))
        .otherwise(t)
    )


def field_count(fields: Column) -> Column:
    """Number of fields of a split record; 0 when the record did not split."""
    return F.coalesce(F.size(fields), F.lit(0))


def to_timestamp(text: Column) -> Column:
    """Parse checked timestamp text into timestamp_ntz (NULL when invalid)."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def to_int(text: Column) -> Column:
    """Parse an optionally signed integer within int range (NULL when invalid)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def to_decimal(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """Parse an optionally signed decimal numeral (NULL when invalid)."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def is_uuid(text: Column) -> Column:
    """Text is a UUID as PostgreSQL accepts it."""
    return text.rlike(UUID_TEXT)


def normalize_uuid(text: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 form of accepted UUID text."""
    hexes = F.lower(F.regexp_replace(text, r"[{}\-]", ""))
    return F.concat_ws(
        "-",
        F.substring(hexes, 1, 8),
        F.substring(hexes, 9, 4),
        F.substring(hexes, 13, 4),
        F.substring(hexes, 17, 4),
        F.substring(hexes, 21, 12),
    )
