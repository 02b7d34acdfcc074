"""Column functions for station times.

Feeds write times as ISO text. Two rules apply to that text:

* An *instant* exists when the text is ``yyyy-MM-ddTHH:mm:ss``, optionally followed by a
  fraction of one to nine digits, then ``Z``, and names a real UTC date and time. Digits
  past the sixth are dropped (microsecond precision). Ordering uses instants, never text:
  ``...07Z`` is later than ``...06.9Z``.
* The published mart keeps only times with exactly six fraction digits and shows them
  truncated to the second.

Every function here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any ISO instant the feeds write: seconds, an optional 1-9 digit fraction, then Z.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
# The only shape the mart publishes: exactly six fraction digits, then Z.
MICROS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z\z"
# The published second-precision text.
SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# Rank of a time that is NULL, empty or not a valid instant: below every real instant.
INVALID_RANK = -(2**63)

# Epoch seconds of the first and last second of the years 1 to 9999.
EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_time(text: Column) -> Column:
    """The time a text names, to the microsecond; NULL for an impossible date or time.

    The text must have the shape of an instant. A cast reads it several times faster than a pattern does, but knows a year 0.
    """
    return F.when(~text.startswith("0000"), text.try_cast("timestamp"))


def instant_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a valid instant text, else NULL."""
    text = _col(c)
    return F.when(text.rlike(INSTANT_PATTERN), F.unix_micros(_utc_time(text)))


def instant_rank(c: Column | str) -> Column:
    """A never-NULL ordering key: the instant in microseconds, or INVALID_RANK."""
    return F.coalesce(instant_micros(c), F.lit(INVALID_RANK))


def instant_hour(c: Column | str) -> Column:
    """The instant truncated to the whole UTC hour, as a TIMESTAMP."""
    micros = instant_micros(c)
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("long") * F.lit(_MICROS_PER_HOUR))


def utc_date_of_micros(micros: Column) -> Column:
    """The UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return utc_date_of_micros(F.unix_micros(_col(ts)))


def instant_date(c: Column | str) -> Column:
    """The UTC date of a valid instant text, else NULL."""
    return utc_date_of_micros(instant_micros(c))


def normalize_timestamp(c: Column | str) -> Column:
    """Second-precision text of a time with exactly six fraction digits; '' for anything else.

    Truncates, never rounds: ``05:06:07.890000Z`` gives ``05:06:07``.
    """
    text = _col(c)
    ok = text.rlike(MICROS_PATTERN) & _utc_time(text).isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)), F.substring(text, 1, 19)).otherwise(F.lit(""))


def epoch_to_iso(c: Column | str) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-ddTHH:mm:ssZ``; NULL stays NULL, and a number that names no instant of
    the years 1 to 9999 gives NULL."""
    seconds = _col(c).cast("long")
    seconds = F.when(seconds.between(*EPOCH_SECONDS), seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("SECOND", seconds, epoch), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def seconds_text_to_ntz(c: Column | str) -> Column:
    """Parse published ``yyyy-MM-ddTHH:mm:ss`` text into TIMESTAMP_NTZ; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(SECONDS_PATTERN), text.try_cast("timestamp_ntz"))


def utc_instant(text: str) -> Column:
    """A literal TIMESTAMP for an ISO instant such as ``2024-06-17T00:00:00Z``."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a TIMESTAMP's UTC date (the archive's partition value)."""
    return utc_date(ts).cast("string")
