"""Native column expressions: folding, usernames, digests, conversions."""

from relata.functions.text import (
    company_username,
    digits,
    fold,
    is_blank,
    is_integer_text,
    password_digest,
    person_username,
    stamp_load,
    text_to_int,
    trimmed_length,
)

__all__ = [
    "company_username",
    "digits",
    "fold",
    "is_blank",
    "is_integer_text",
    "password_digest",
    "person_username",
    "stamp_load",
    "text_to_int",
    "trimmed_length",
]
