"""Column functions over text: coordinate checks and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text as the content check accepts it: optional minus, digits, a point,
# digits. There is no range check, so 999.0 passes while 1, .5, +1.0 and 5.0E-5 fail.
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+\.[0-9]+\z"


def is_plain_decimal(c: Column | str, pattern: str = DECIMAL_TEXT_PATTERN) -> Column:
    """True when the whole text matches the pattern; NULL text is False."""
    text = F.col(c) if isinstance(c, str) else c
    return F.coalesce(text.rlike(pattern), F.lit(False))


def last_segment(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_data_file(path: Column | str) -> Column:
    """A data file is one whose name starts with neither '_' (markers) nor '.' (checksums)."""
    name = last_segment(path)
    return ~(name.startswith("_") | name.startswith("."))
