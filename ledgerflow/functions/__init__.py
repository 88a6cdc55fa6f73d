"""Column expressions shared by every operator."""

from ledgerflow.functions.dates import (
    calendar_day,
    is_strict_iso_date,
    month_text,
    ntz_as_utc,
    ntz_epoch_micros,
    parse_datetime,
    utc_date,
)
from ledgerflow.functions.money import cents, round_cents, to_money
from ledgerflow.functions.text import (
    UNKNOWN_EMAIL,
    fill_missing_emails,
    international_phone,
    normalize_currency,
    phone_issue,
    standardize_phone,
    strip_whitespace,
)

__all__ = [
    "UNKNOWN_EMAIL",
    "calendar_day",
    "cents",
    "fill_missing_emails",
    "international_phone",
    "is_strict_iso_date",
    "month_text",
    "ntz_as_utc",
    "ntz_epoch_micros",
    "utc_date",
    "normalize_currency",
    "parse_datetime",
    "phone_issue",
    "round_cents",
    "standardize_phone",
    "strip_whitespace",
    "to_money",
]
