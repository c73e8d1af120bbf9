"""Column expressions for building and normalizing device and direction labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    substring,
    when,
)

MISSING_NAME = "None"
UNKNOWN_DIRECTION = "unknown"
SHORT_LABEL_LENGTH = 30

# All Unicode whitespace characters. The ideographic space (U+3000) has the highest code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs, newlines and no-break spaces ``trim`` ignores."""
    # Fast path: trimming by a character set is slow, and nearly all values start and end with non-whitespace ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(_WHITESPACE)))


def fill_missing_name(text: Column | str) -> Column:
    """Replace a null zone, gate or device name with the string ``"None"``, so that its traffic is still counted."""
    return coalesce(text, lit(MISSING_NAME))


def device_identity(host: str, port: str) -> Column:
    """Return ``host:port``, or only the host if the port is null, blank or the string ``"nan"``."""
    stripped_port = strip(col(port))
    valid_port = when((col(port) != "nan") & (stripped_port != ""), stripped_port)
    return concat_ws(":", fill_missing_name(strip(col(host))), valid_port)


def movement_label(origin: str, destination: str) -> Column:
    """Build the ``origin - destination`` direction label for a movement between two zones."""
    return concat(fill_missing_name(origin), lit(" - "), fill_missing_name(destination))


def fill_missing_direction(direction: str = "direction") -> Column:
    """Map null and empty directions to a single ``unknown`` series. Whitespace-only values are unchanged."""
    return when(col(direction) != "", col(direction)).otherwise(UNKNOWN_DIRECTION)


def truncate_label(text: str, length: int = SHORT_LABEL_LENGTH) -> Column:
    """Truncate a label for a chart legend, appending an ellipsis if it exceeds ``length``."""
    truncated = concat(substring(text, 1, length), lit("..."))
    return when(F.length(text) > length, truncated).otherwise(col(text))
