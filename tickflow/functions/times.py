"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# ISO 8601. Spark's cast also accepts a bare year or time of day, which are not valid trade times.
_ISO_LOCAL_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
_ISO_PATTERN = rf"^\s*({_ISO_LOCAL_PATTERN})(Z|[+-]\d\d(?::?\d\d)?)?\s*\z"
_ISO_ZEROS = "0000-00-00T00:00:00"
# Producers usually omit the time zone and write either six fractional digits or none.
_FAST_PATH_LENGTHS = [len(_ISO_ZEROS), len(f"{_ISO_ZEROS}.000000")]


def micros_into_period(timestamp: Column | str, seconds: int) -> Column:
    """Return the microsecond offset of ``timestamp`` in its epoch-aligned period of ``seconds``."""
    return F.pmod(F.unix_micros(timestamp), F.lit(seconds * MICROS_PER_SECOND))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of ``seconds``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - micros_into_period(timestamp, seconds)
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    midnight_micros = F.unix_micros(timestamp) - micros_into_period(timestamp, DAY)
    return F.date_from_unix_date(
        (midnight_micros / (DAY * MICROS_PER_SECOND)).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Other input returns null.

    The producers' usual format is tried first as a fast path, since it needs no regex matching.
    """
    use_fast_path = F.octet_length(text).isin(_FAST_PATH_LENGTHS) & (
        F.substring(text, 11, 1) == "T"
    )
    fast_path_text = F.when(use_fast_path, F.concat(text, F.lit("Z")))
    local_time = F.regexp_extract(text, _ISO_PATTERN, 1)
    offset = F.regexp_extract(text, _ISO_PATTERN, 2)
    padding = F.substr(F.lit(_ISO_ZEROS), F.length(local_time) + 1)
    normalized_text = F.concat(
        local_time, padding, F.when(offset != "", offset).otherwise("Z")
    )
    return F.coalesce(
        fast_path_text.try_cast("timestamp"), normalized_text.try_cast("timestamp")
    )


def format_instant(timestamp: Column | str) -> Column:
    """Format as ISO 8601 in UTC with no zone, using six fractional digits unless all are zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = micros_into_period(timestamp, 1)
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(datetime_text, F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction).otherwise(""),
    )
