"""Usernames, digests and text conversions against hand-computed values."""

from __future__ import annotations

import hashlib

import pytest

from relata.functions import company_username, password_digest, person_username, text_to_int


def one(spark, expr, *values, schema="a string, b string"):
    width = len(schema.split(","))
    rows = [tuple(values) + (None,) * (width - len(values))]
    return spark.createDataFrame(rows, schema).select(expr.alias("r")).first()["r"]


def test_person_username_lowercases_and_removes_spaces(spark):
    assert one(spark, person_username("a", "b"), "Ana María", "De la Paz") == "anamaríadelapaz"


def test_person_username_is_null_when_a_name_is_null(spark):
    assert one(spark, person_username("a", "b"), "Ana", None) is None


def test_person_username_cuts_each_name_to_fifty(spark):
    assert one(spark, person_username("a", "b"), "x" * 60, "y" * 60) == "x" * 50 + "y" * 50


def test_company_username_removes_ordinal_colon_only(spark):
    assert one(spark, company_username("a"), "Acme Nº:7") == "Acme N7"
    assert one(spark, company_username("a"), "Acme N°:7") == "Acme N°:7"


@pytest.mark.parametrize("text, expected", [
    ("abc", "0xBA7816BF8F01CFEA414140DE5DAE2223"),
    ("año", "0xF7B634CA12E1020EDB1F0BF502B5DCC0"),
    ("", "0xE3B0C44298FC1C149AFBF4C8996FB924"),
    (None, None),
])
def test_password_digest_vectors(spark, text, expected):
    assert one(spark, password_digest("a"), text) == expected


def test_password_digest_hashes_single_byte_text(spark):
    expected = "0x" + hashlib.sha256("ñandú".encode("latin-1")).hexdigest()[:32].upper()
    assert one(spark, password_digest("a"), "ñandú") == expected


def test_password_digest_replaces_characters_outside_latin1(spark):
    expected = "0x" + hashlib.sha256(b"a?b").hexdigest()[:32].upper()
    assert one(spark, password_digest("a"), "a€b") == expected


@pytest.mark.parametrize("text, expected", [("1425", 1425), ("  7 ", 7), ("", 0), ("   ", 0), (None, None),
                                            ("-3", -3)])
def test_text_to_int(spark, text, expected):
    assert one(spark, text_to_int("a"), text) == expected


def test_text_to_int_fails_on_letters(spark):
    with pytest.raises(Exception):
        one(spark, text_to_int("a"), "C1043")


def test_fold_keeps_accents_and_inner_blanks(spark):
    from relata.functions import fold
    assert one(spark, fold("a"), "Hogar y Jardín  ") == "hogar y jardín"
