"""Timestamp parsing and formatting. All functions use UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)

# Month and time zone abbreviations used in RFC 822 dates.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_RFC822_DATE_PATTERN = (
    rf"\A(?:[A-Za-z]{{3}}, )?(\d\d?) ({'|'.join(MONTHS)}) (\d{{4}}) "
    rf"(\d\d:\d\d(?::\d\d)?) ([+-]\d{{4}}|{'|'.join(ZONE_OFFSETS)})\z"
)
_RUN_ID_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"

# Epoch seconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_SECOND = -62_135_596_800
_MAX_EPOCH_SECOND_EXCLUSIVE = 253_402_300_800


def to_micros(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // timedelta(microseconds=1)


def timestamp_or_now(now: datetime | None) -> Column:
    """Return ``now`` as a literal, or the query start time if it is None."""
    return F.current_timestamp() if now is None else F.lit(now)


def time_bucket(timestamp: Column, length: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of duration ``length`` that contains ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(to_micros(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(HOUR)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or an offset. Return null for any other input.

    A plain cast would also accept ``12:30`` or ``2026``, filling in the rest from the session clock and time zone.
    """
    # Valid timestamps are ASCII, and indexing by byte avoids scanning the preceding characters.
    text_bytes = text.cast("binary")
    has_date = F.substring(text_bytes, 11, 1) == b"T"
    has_zone = F.endswith(text, F.lit("Z")) | F.substring(text_bytes, -6, 1).isin(
        b"+", b"-"
    )
    return F.when(has_date & has_zone, F.try_to_timestamp(text))


def parse_feed_date(text: Column) -> Column:
    """An Atom (ISO-8601) or RSS (``Sat, 3 Jan 2026 10:00:00 GMT``) date as a timestamp; null if unreadable.

    The weekday is ignored, since feeds often get it wrong.
    """
    day, month, year, time, zone = (
        F.regexp_extract(text, _RFC822_DATE_PATTERN, group) for group in range(1, 6)
    )
    offsets = F.str_to_map(
        F.lit(",".join(f"{name}:{offset}" for name, offset in ZONE_OFFSETS.items()))
    )
    normalized = F.concat(
        F.concat_ws("-", year, F.find_in_set(month, F.lit(",".join(MONTHS))), day),
        F.lit("T"),
        F.rpad(time, 8, ":00"),
        F.coalesce(F.try_element_at(offsets, zone), zone),
    )
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_RFC822_DATE_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601, truncated to seconds, e.g. ``2026-01-15T06:00:00+00:00``."""
    return F.concat(
        _format_epoch_second(time_bucket(timestamp, SECOND)), F.lit("+00:00")
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond. Return null outside years 1 to 9999."""
    whole_seconds = F.floor(seconds)
    micros = F.rint((seconds - whole_seconds) * to_micros(SECOND)).cast("bigint")
    in_range = (seconds >= _MIN_EPOCH_SECOND) & (seconds < _MAX_EPOCH_SECOND_EXCLUSIVE)
    return F.when(
        in_range, F.timestamp_micros(whole_seconds * to_micros(SECOND) + micros)
    )


def format_iso_timestamp_micros(timestamp: Column) -> Column:
    """Format like :func:`format_iso_timestamp`, adding six fractional digits unless the fraction is zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    fraction = F.when(micros == 0, "").otherwise(F.format_string(".%06d", micros))
    return F.concat(
        _format_epoch_second(time_bucket(timestamp, SECOND)), fraction, F.lit("+00:00")
    )


def format_run_id(start_time: datetime) -> str:
    """The id of a run that starts at ``moment``: its UTC second, like ``20260115T060000Z``."""
    return f"{start_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"


def run_id_to_iso(run_id: Column) -> Column:
    """Convert a valid run ID to an ISO-8601 string."""
    return F.regexp_replace(run_id, _RUN_ID_PATTERN, "$1-$2-$3T$4:$5:$6+00:00")


def run_id_to_timestamp(run_id: Column) -> Column:
    """Parse a run ID to a timestamp, or null if invalid."""
    return F.when(
        run_id.rlike(_RUN_ID_PATTERN), F.try_to_timestamp(run_id_to_iso(run_id))
    )


def _format_epoch_second(epoch_second: Column) -> Column:
    timestamp_ntz = F.timestamp_add(
        "SECOND", epoch_second, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
