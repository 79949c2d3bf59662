"""Text folding of category labels, and short forms of ids."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def packed_id(text: Column) -> Column:
    """A text as bytes, a lower-case UUID in 17 of them; ``unpacked_id`` gives the text back."""
    # The line end that $ allows isn't part of a UUID.
    uuid = text.rlike(_UUID) & (F.length(text) == 36)
    return F.when(uuid, F.concat(F.lit(b"\x01"), F.unhex(F.replace(text, F.lit("-"), F.lit(""))))).otherwise(
        F.concat(F.lit(b"\x00"), text.cast("binary"))
    )


def unpacked_id(packed: Column) -> Column:
    """The text that ``packed_id`` was given."""
    rest = F.substring(packed, 2, 2**31 - 1)
    digits = F.lower(F.hex(rest))
    groups = (F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.concat_ws("-", *groups)).otherwise(rest.cast("string"))


def category_key(col: Column) -> Column:
    """Folded category key: trimmed of surrounding white space, Unicode NFC, lower case.

    An empty result, or NULL, gives NULL.  Apply it to distinct labels: it runs
    in Python.  The vectorised function is built here so that it travels to
    the executors by value and needs nothing of this package installed there.
    """

    def fold(labels):
        def one(label):
            if label is None:
                return None
            folded = unicodedata.normalize("NFC", label.strip()).lower()
            return folded or None

        return labels.map(one)

    return F.pandas_udf(fold, "string")(col)
