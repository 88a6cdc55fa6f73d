"""Text cleaning for contact details and currency codes.

All functions map a Column to a Column and run inside whole-stage code generation; none
of them calls Python per row.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written where a customer has no usable email address.
UNKNOWN_EMAIL = "unknown@domain.com"

# Whitespace of any kind, as stripped from both ends of text: the Unicode White_Space
# characters (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space) and the
# ASCII information separators 0x1c-0x1f.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Anything that is not a decimal digit of some script.
_NON_DIGIT = r"\P{Nd}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (not only the space character).

    Spark's ``trim`` with a character set runs without a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITESPACE))


def standardize_phone(c: Column | str) -> Column:
    """Keep only the decimal digits of a phone number, in order; NULL when none remain.

    Letters are dropped (a vanity number loses its word), digits of any script are kept
    and country codes are left as written.
    """
    return F.nullif(F.regexp_replace(_col(c), _NON_DIGIT, ""), F.lit(""))


def fill_missing_emails(c: Column | str, placeholder: str = UNKNOWN_EMAIL) -> Column:
    """Strip whitespace; a NULL or empty address becomes the placeholder.

    Case is kept and malformed addresses stay as they are.
    """
    return F.coalesce(F.nullif(strip_whitespace(c), F.lit("")), F.lit(placeholder))


@lru_cache
def _digits() -> tuple[str, str]:
    """The decimal digits of all scripts, and the ASCII digits with the same values."""
    digits = [chr(c) for c in range(0x80, sys.maxunicode) if chr(c).isdecimal()]
    return "".join(digits), "".join(str(int(d)) for d in digits)


def ascii_digits(c: Column | str) -> Column:
    """The decimal digits of a text, in order, written as 0-9 whatever their script."""
    found = F.regexp_replace(_col(c), _NON_DIGIT, "")
    other = F.translate(found, *_digits())
    return F.when(found.rlike("[^0-9]"), other).otherwise(found)


def international_phone(c: Column | str) -> Column:
    """A phone number as ``+`` and country code; NULL if no rule fits.

    Behind a ``+`` the country code is given, and 8 to 15 digits are a number. Without one, 10 digits
    are a North American number, and so are 11 digits that begin with its country code 1.
    """
    digits, size = ascii_digits(c), F.length(ascii_digits(c))
    given = F.coalesce(_col(c).rlike(r"^[^\p{Nd}]*\+"), F.lit(False))
    return (
        F.when(given, F.when(size.between(8, 15), F.concat(F.lit("+"), digits)))
        .when(size == 10, F.concat(F.lit("+1"), digits))
        .when((size == 11) & digits.startswith("1"), F.concat(F.lit("+"), digits))
    )


def phone_issue(c: Column | str) -> Column:
    """Why a phone number can't be dialled: ``missing``, ``contains letters`` (of any script) or
    ``wrong length``; NULL if it can."""
    return (
        F.when(F.coalesce(strip_whitespace(c) == "", F.lit(True)), "missing")
        .when(_col(c).rlike(r"\p{L}"), "contains letters")
        .when(international_phone(c).isNull(), "wrong length")
    )


# Text that upper-casing leaves unchanged: ASCII with no lowercase letter.
_ASCII_NO_LOWER = r"^[\x00-\x60\x7b-\x7f]*$"


def upper_case(c: Column | str) -> Column:
    """Unicode upper case, skipping the case mapping when it cannot change the text.

    Spark's ``upper`` goes through full Unicode case mapping, which costs far more
    than the pattern test that proves most codes are already upper-case ASCII.
    """
    c = _col(c)
    return F.when(c.rlike(_ASCII_NO_LOWER), c).otherwise(F.upper(c))


def normalize_currency(c: Column | str) -> Column:
    """Strip whitespace and upper-case a currency code; an empty code becomes NULL."""
    return F.nullif(upper_case(strip_whitespace(c)), F.lit(""))
