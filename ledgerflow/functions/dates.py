"""The date rules.

Two rules exist on purpose:

* ``parse_datetime`` is the cleaning rule. After stripping whitespace it accepts a real
  calendar date written ``YYYY-MM-DD`` or ``YYYYMMDD``, optionally followed by ``T`` or a
  space and ``HH:MM[:SS[.fraction]]`` with an optional zone (``Z`` or ``+HH:MM``) that
  is ignored. The time of day is kept, so an order at 10:30 does not match a midnight
  rate. Anything else is NULL.
* ``is_strict_iso_date`` is the profiling rule: exactly ten characters ``YYYY-MM-DD``
  naming a real date.

Both are built from regular expressions and ``try_cast``; neither depends on the
session time zone or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_whitespace

_DATE_PART = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
_TIME_PART = r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?"
_ACCEPTED = "^" + _DATE_PART + _TIME_PART + r"\z"
_STRICT_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})"
_ZONE_SUFFIX = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(c: Column | str) -> Column:
    """Parse text by the cleaning date rule into ``timestamp_ntz``; NULL when invalid.

    The common shape (a dashed date, optionally with a time and no zone) is cast
    directly. Other accepted shapes are rewritten first: a compact ``YYYYMMDD`` date gets
    its dashes and a zone suffix is dropped. ``try_cast`` rejects dates that do not
    exist, such as 2022-02-30.
    """
    text = strip_whitespace(c)
    dashed = F.when(text.substr(5, 1) == "-", text).otherwise(F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3"))
    local = F.regexp_replace(dashed, _ZONE_SUFFIX, "")
    return F.when(text.rlike(_PLAIN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_ACCEPTED), local.try_cast("timestamp_ntz")
    )


def is_strict_iso_date(c: Column | str) -> Column:
    """True when the text is exactly ``YYYY-MM-DD`` and names a real calendar date.

    NULL input gives false, so ``~is_strict_iso_date(c)`` flags missing values too.
    """
    c = _col(c)
    ok = c.rlike(_STRICT_ISO) & c.try_cast("date").isNotNull()
    return F.coalesce(ok, F.lit(False))


def calendar_day(ts: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    return F.to_date(_col(ts))


def month_text(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp or date; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, read as UTC.

    Days and the time of day are counted apart: neither knows a session time zone, so no
    hour is lost where that zone changes its clocks.
    """
    ts = _col(ts)
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def ntz_as_utc(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` read as a UTC instant (``timestamp``), independent of the session zone."""
    return F.timestamp_micros(ntz_epoch_micros(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (``timestamp``), independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
