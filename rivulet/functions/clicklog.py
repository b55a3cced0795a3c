"""Field access for tab-separated click-log lines ``host TAB session_id TAB time [TAB ...]``.

Trailing TABs are removed before splitting, as a JVM ``split("\\t")`` would drop the trailing
empty fields. No other trimming, case change or quoting rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import rtrim_char

# The only accepted shape of a logged time: 'YYYY-MM-DD HH:MM:SS' in ASCII digits.
LOG_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_fields(log: Column | str) -> Column:
    """All of the line's TAB-separated fields after trailing TABs are removed; null for a null line."""
    return F.split(rtrim_char(_col(log), "\t"), "\t")


def _head_fields(log: Column | str) -> Column:
    # Fields 1 to 3 and the unsplit rest: long trailing fields are never split.
    return F.split(rtrim_char(_col(log), "\t"), "\t", 4)


def has_session(log: Column | str) -> Column:
    """True when the line has at least two fields; false for a null line."""
    return F.coalesce(F.size(_head_fields(log)) >= 2, F.lit(False))


def field_count(log: Column | str) -> Column:
    """Number of fields of ``log_fields`` (0 for a null line)."""
    return F.coalesce(F.size(log_fields(log)), F.lit(0))


def host_of(log: Column | str) -> Column:
    """Field 1 of a line that has at least two fields, else null."""
    f = _head_fields(log)
    return F.when(F.size(f) >= 2, F.get(f, 0))


def session_id_of(log: Column | str) -> Column:
    """Field 2 (the session id), or null when the line has fewer than two fields."""
    return F.get(_head_fields(log), 1)


def time_text_of(log: Column | str) -> Column:
    """Field 3 with one trailing CR removed, or null when there is no field 3."""
    return F.regexp_replace(F.get(_head_fields(log), 2), "\r\\z", "")


def extra_of(log: Column | str) -> Column:
    """Field 4 and all later ones, with the TABs between them, or null when there is no field 4."""
    return F.get(_head_fields(log), 3)


def parse_log_time(text: Column | str) -> Column:
    """TIMESTAMP (UTC) of a 'YYYY-MM-DD HH:MM:SS' text, or null unless the text has exactly that
    shape and names a real calendar time (month 1-12, a day of that month, hour 0-23, minute and
    second 0-59). The shape is checked by a pattern, the calendar by Spark's strict datetime parser
    given an explicit UTC offset, so the session time zone plays no part. The text is referenced
    twice only, which keeps the expression small wherever the optimizer inlines it."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(t.rlike(LOG_TIME_PATTERN), parsed)


def hour_of(ts: Column | str) -> Column:
    """``ts`` truncated to the whole UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def day_of(ts: Column | str) -> Column:
    """The UTC day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(24 * MICROS_PER_HOUR)).cast("int"))


def floor_time(ts: Column | str, micros_per_unit: int) -> Column:
    """``ts`` truncated to a whole number of ``micros_per_unit`` since the epoch (UTC aligned)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(micros_per_unit)))
