"""Column expressions for the marketplace's text rules.

All of them are native Spark expressions: they stay inside whole-stage code
generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the legacy database stores in its single-byte code page; others
# become '?' before a password is digested, as an implicit conversion would.
_OUTSIDE_LATIN1 = "[^\\x{0000}-\\x{00FF}]"

# The two characters removed from legal names to form a company username:
# the masculine ordinal indicator (U+00BA) followed by a colon.
COMPANY_NAME_DROP = "º:"

# Longest prefix of a name that the username functions read.
NAME_PREFIX = 50


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison key for text: lower-cased, trailing blanks removed.

    The legacy database compares text case-insensitively and ignores trailing
    blanks; accents and inner blanks still count.
    """
    return F.lower(F.rtrim(col_(c)))


def trimmed_length(c: Column | str) -> Column:
    """Length in characters, trailing blanks not counted."""
    return F.length(F.rtrim(col_(c)))


def person_username(first: Column | str, last: Column | str) -> Column:
    """Username of a person: both names cut to 50, joined, lower-cased, spaces removed.

    NULL when either name is NULL (plain ``concat`` propagates NULL).
    """
    joined = F.concat(F.substring(col_(first), 1, NAME_PREFIX), F.substring(col_(last), 1, NAME_PREFIX))
    return F.replace(F.lower(joined), F.lit(" "), F.lit(""))


def company_username(legal_name: Column | str) -> Column:
    """Username of a company: legal name cut to 50 with every 'º:' removed; case and blanks kept."""
    return F.replace(F.substring(col_(legal_name), 1, NAME_PREFIX), F.lit(COMPANY_NAME_DROP), F.lit(""))


def password_digest(text: Column | str) -> Column:
    """'0x' plus the first 16 bytes of SHA-256 of the text, as 32 upper-case hex digits.

    The text is cut to 50 characters and hashed as single-byte Latin-1, which is
    how the legacy function received it. This format exists for compatibility
    only; it is not safe password storage.
    """
    cut = F.substring(col_(text), 1, NAME_PREFIX)
    latin1 = F.encode(F.regexp_replace(cut, _OUTSIDE_LATIN1, "?"), "ISO-8859-1")
    return F.concat(F.lit("0x"), F.upper(F.substring(F.sha2(latin1, 256), 1, 32)))


def stamp_load(as_of) -> Column:
    """One load time for every row of a run, as TIMESTAMP_NTZ."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of).cast("timestamp_ntz")


def is_blank(c: Column | str) -> Column:
    """True for an empty or all-blank string."""
    return F.trim(col_(c)) == F.lit("")


INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal integer, blanks around allowed."""
    return col_(c).rlike(INT_PATTERN)


def text_to_int(c: Column | str) -> Column:
    """Converts text as an insert into an integer column does: blank gives 0, NULL stays NULL.

    Any other text that is not a signed decimal integer fails the job, whatever
    the session's ANSI setting.
    """
    c = col_(c)
    bad = F.raise_error(F.concat(F.lit("not an integer: '"), c, F.lit("'")))
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(is_blank(c), F.lit(0).cast("bigint"))
            .when(is_integer_text(c), F.trim(c).cast("bigint"))
            .otherwise(bad.cast("bigint")))


def digits(c: Column | str) -> Column:
    """A number written in decimal digits."""
    return col_(c).cast("string")
