"""Publication timestamp and local date expressions, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Kolkata"

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# RSS format, e.g. "Mon, 15 Jan 2024 10:00:00 +0530". Weekday, seconds and zone are optional.
_RFC822_PATTERN = (
    r"(?i)^([a-z]+, )?\d{1,2} [a-z]{3} ((?!0000)\d{4}|\d{2}) \d{2}:\d{2}(:\d{2})?"
    r"( ([+-]\d{2}:?\d{2}|GMT|UTC|Z|IST))?\z"
)

# Atom format, e.g. "2024-01-15T10:00:00.123+05:30". Time, fraction and zone are optional.
_ISO8601_PATTERN = (
    r"(?i)^(?!0000)\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def publication_time(published: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Parse an RFC 822 or ISO 8601 string into a timestamp, returning null for anything else.

    Strings without a time zone are interpreted in ``zone``. The format is validated first because
    Spark's parsers are too lenient: they parse "2024" as a date and "10:00:00" as a time today.
    """
    text = F.trim(published)
    return F.when(
        text.rlike(_RFC822_PATTERN), _parse_rfc822_timestamp(text, zone)
    ).when(text.rlike(_ISO8601_PATTERN), _parse_iso8601_timestamp(text, zone))


def _parse_rfc822_timestamp(text: Column, zone: str) -> Column:
    # Strip the weekday, since feeds often get it wrong.
    text = F.substring_index(F.upper(text), ", ", -1)
    # Java would resolve IST to Iceland's time zone rather than India's.
    text = F.replace(text, F.lit("IST"), F.lit("+0530"))
    # Append the default zone as the fifth field, unless the string already has one.
    text = F.substring_index(F.concat(text, F.lit(f" {zone}")), " ", 5)
    return F.try_to_timestamp(text, F.lit("d MMM [yyyy][yy] HH:mm[:ss] [XX][VV]"))


def _parse_iso8601_timestamp(text: Column, zone: str) -> Column:
    text = F.regexp_replace(F.upper(text), r"^.{10}$", "$0 00:00:00")
    text = F.regexp_replace(text, r"^.{19}[.\d]*$", f"$0 {zone}")
    return text.try_cast("timestamp")


def parse_load_date(text: Column) -> Column:
    """Parse the dd-MM_yyyy load date used in all-text bronze, returning null if invalid."""
    return F.when(
        text.rlike(r"^\d{2}-\d{2}_(?!0000)\d{4}\z"), F.try_to_date(text, "dd-MM_yyyy")
    )


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket of ``instant`` since the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def local_date(instant: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the calendar date of ``instant`` in ``zone``."""
    epoch_days = time_bucket(F.from_utc_timestamp(instant, zone), DAY_S)
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_hour(instant: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the hour (0-23) of ``instant`` in ``zone``."""
    epoch_hours = time_bucket(F.from_utc_timestamp(instant, zone), HOUR_S)
    return F.pmod(epoch_hours, F.lit(24)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def date_in_zone(timestamp: datetime | None = None, zone: str = DEFAULT_ZONE) -> date:
    """Return the local date of ``timestamp`` (default: now). Naive values are treated as local."""
    if timestamp is None:
        return datetime.now(ZoneInfo(zone)).date()
    return (
        timestamp.astimezone(ZoneInfo(zone)) if timestamp.tzinfo else timestamp
    ).date()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range with optional start and end bounds."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def since(cls, days: int, today: date | None = None) -> DateRange:
        """Return a range from ``days`` before today, open-ended because feeds post-date entries."""
        return cls(start=(today or date_in_zone()) - timedelta(days=days))

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def contains(self, day: Column) -> Column:
        """Build a range predicate that supports pushdown. Nulls match only an unbounded range."""
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= day >= F.lit(self.start)
        if self.end is not None:
            predicate &= day <= F.lit(self.end)
        return predicate

    def contains_instant(self, instant: Column, zone: str = DEFAULT_ZONE) -> Column:
        """Like :meth:`contains`, but for a timestamp's local date. Also supports pushdown."""
        midnight = time(tzinfo=ZoneInfo(zone))
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= instant >= F.lit(datetime.combine(self.start, midnight))
        if self.end is not None:
            predicate &= instant < F.lit(
                datetime.combine(self.end + timedelta(days=1), midnight)
            )
        return predicate


ALL_DATES = DateRange()
