"""Column expressions for review text, ratings and dates.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from file names and ratings: space, tab, CR, LF.
TRIM_CHARACTERS = " \t\r\n"

# The 31 ASCII punctuation marks deleted from review text: Python's
# string.punctuation without the backtick.
PUNCTUATION_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_{|}~"

# A rating is a plain decimal number once trimmed: optional sign, digits,
# optional fraction ("4", " 4", "4.0", "5 "); "five", "4 stars", "n/a" are not.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Matches every code point above U+007F.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"

# Word tokens: maximal runs of ASCII letters, digits and underscore.
TOKEN_PATTERN = r"\w+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Trim spaces, tabs, CR and LF from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def parse_rating(c) -> Column:
    """Read a raw rating as a double: trimmed decimal text, else null."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))


def is_blank(c) -> Column:
    """Null, or text that is empty once trimmed of white space."""
    c = _col(c)
    return c.isNull() | (trim_space(c) == F.lit(""))


def strip_non_ascii(c) -> Column:
    """Delete every character above U+007F; null or empty input gives null.

    An emoji-only text therefore becomes the empty string, while an empty
    text becomes null.
    """
    c = _col(c)
    return F.when(c != F.lit(""), F.regexp_replace(c, NON_ASCII_PATTERN, ""))


def strip_punctuation(c) -> Column:
    """Delete the 31 punctuation marks; the backtick, spaces and newlines stay."""
    return F.translate(_col(c), PUNCTUATION_MARKS, "")


def clean_body(c) -> Column:
    """Normalised review text: ASCII only, lower case, no punctuation."""
    return strip_punctuation(F.lower(strip_non_ascii(c)))


def word_count(c) -> Column:
    """Number of space characters plus one; newlines do not separate words."""
    c = _col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + F.lit(1)).cast("int")


def tokens(c) -> Column:
    """Lower-case word tokens in order, repeats kept; null text gives []."""
    found = F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def is_nan_text(c) -> Column:
    """Text that reads 'nan' in any case once trimmed (a missing-value marker)."""
    return F.lower(trim_space(c)) == F.lit("nan")


def year_month(c) -> Column:
    """A date as 'yyyy-MM' text."""
    return F.date_format(_col(c), "yyyy-MM")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def binary_label(rating, threshold: float = 3.0) -> Column:
    """1.0 when the rating is above the threshold, else 0.0."""
    return F.when(_col(rating) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def unit_interval_hash(purpose: str, seed: int, key) -> Column:
    """A repeatable number in [0, 1) from the MD5 of 'purpose:seed:key'.

    The first 8 hex digits of the digest, read as an unsigned integer and
    divided by 16^8. It depends only on the key, never on partitioning or row
    order, so a rerun or a retried task assigns every row the same way.
    """
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16**8))
