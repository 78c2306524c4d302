"""Text standardization of the raw extracts.

Every rule here is a plain ``Column`` expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional minus, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# An ISO calendar date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """The text with surrounding white space removed; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def match_key(c: Column | str) -> Column:
    """Case-insensitive comparison key: trimmed and lower-cased."""
    return F.lower(clean(c))


def canonical(c: Column | str, values: Iterable[str]) -> Column:
    """The canonical spelling of a closed-list value, matched ignoring case and padding.

    Text outside the list, and null, give null.
    """
    key = match_key(c)
    out = F.lit(None).cast("string")
    for v in reversed(list(values)):
        out = F.when(key == F.lit(v.lower()), F.lit(v)).otherwise(out)
    return out


def plain_decimal(c: Column | str) -> Column:
    """A trimmed plain decimal number as a double, else null (``3,450``, ``N/A``, ``nan``...)."""
    t = clean(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def iso_date(c: Column | str) -> Column:
    """A trimmed exact ``yyyy-MM-dd`` text that names a real calendar date, else null."""
    t = clean(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def is_invalid_decimal(c: Column | str) -> Column:
    """True when a present text is not a plain decimal number."""
    return _col(c).isNotNull() & ~F.coalesce(clean(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_invalid_date(c: Column | str) -> Column:
    """True when a present text is not an exact, real ``yyyy-MM-dd`` date."""
    return _col(c).isNotNull() & iso_date(c).isNull()
