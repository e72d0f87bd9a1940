"""Golden cases for the name, street, label and account rules, on rows built here.

All names and addresses below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from parcelforge.functions import addresses, text


def one(spark, expr, schema, values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("v")).first()["v"]


NAME = "owner_first_name string, owner_initial_name string, owner_last_name string"


@pytest.mark.parametrize("first, initial, last, expected", [
    (" Ada ", "Q", "Stone", "Ada Q Stone"),
    ("Ada", " ", "Stone", "Ada Stone"),
    (None, "Q", "Acme LLC", "Acme LLC"),
    ("nan", None, "Stone", "Stone"),
    ("Nan", None, "Stone", "Nan Stone"),
    ("NaN", "nan", "Stone", "NaN Stone"),
    ("Ada", None, None, "Ada"),
    (None, None, None, ""),
    ("\tAda ", " ", " Stone\t", "Ada Stone"),
    ("Ada  Mae", None, "Stone", "Ada  Mae Stone"),
])
def test_owner_name(spark, first, initial, last, expected):
    assert one(spark, addresses.owner_name(), NAME, (first, initial, last)) == expected


STREET = "n string, s string, x string"


@pytest.mark.parametrize("number, name, suffix, expected", [
    ("12", "OAK", "ST", "12 OAK ST"),
    ("12", "BROADWAY", None, "12 BROADWAY"),
    (None, None, None, ""),
    ("", "OAK", "nan", " OAK nan"),
    (" 12", "Oak ", None, " 12 Oak "),
])
def test_property_street(spark, number, name, suffix, expected):
    assert one(spark, addresses.property_street("n", "s", "x"), STREET, (number, name, suffix)) == expected


OWNER_STREET = ("mail_st_nbr string, prefix_dir string, mail_st_rt string, "
                "own_mail_st_suff string, post_dir string")


@pytest.mark.parametrize("values, expected", [
    (("12", "N", "Oak", "St", None), "12 N Oak St"),
    (("12", None, "Oak ST", "st", "W"), "12 Oak ST W"),
    (("12", None, "Oak Street", "St", None), "12 Oak Street St"),
    (("12", None, " ", "St", None), "12 St"),
    ((None, None, None, None, None), ""),
    (("12", None, "OAK ST", " st\t", None), "12 OAK ST"),
    (("nan", "nan", "Elm", "nan", "nan"), "Elm"),
])
def test_owner_street(spark, values, expected):
    assert one(spark, addresses.owner_street(), OWNER_STREET, values) == expected


CITY = "mail_city string, own_mail_state string, mail_zip string, own_unit_name string, own_unit_nbr string"


@pytest.mark.parametrize("values, expected", [
    (("Utica", "NY", "13501", "Apt", "2"), "Utica, NY 13501 Apt 2"),
    ((None, "NY", "13501", None, None), "NY 13501"),
    (("Utica", None, None, None, None), "Utica,"),
    ((" ", "nan", "", None, None), ""),
])
def test_owner_city_line(spark, values, expected):
    assert one(spark, addresses.owner_city_line(), CITY, values) == expected


def test_owner_label_keeps_empty_lines(spark):
    schema = f"{NAME}, {OWNER_STREET}, {CITY}"
    empty = one(spark, addresses.owner_mailing_label(), schema, (None,) * 13)
    assert empty == "\n\n"
    full = one(spark, addresses.owner_mailing_label(), schema,
               ("Ada", None, "Stone", "12", None, "Oak", "St", None, "Utica", "NY", "13501", None, None))
    assert full == "Ada Stone\n12 Oak St\nUtica, NY 13501"


def test_property_label(spark):
    df = spark.createDataFrame([("Ada Q Stone", "12 OAK ST", "13501"), ("", "12 OAK", None)],
                               "name string, street string, zip string")
    got = [r[0] for r in df.select(addresses.property_mailing_label(
        F.col("name"), F.col("street"), F.col("zip"), "Utica", "NY")).collect()]
    assert got == ["Ada Q Stone\n12 OAK ST\nUtica, NY 13501", "\n12 OAK\nUtica, NY"]


@pytest.mark.parametrize("value, expected", [
    ("123456789012", "123456789012"),
    ("12345678901", "012345678901"),
    ("123", "0123"),
    ("1234567890123", "01234567890123"),
    (" ", "0 "),
    (None, None),
])
def test_pad_account_number(spark, value, expected):
    assert one(spark, text.pad_account_number("a"), "a string", (value,)) == expected


def test_parse_prefixed_number_rejects_text(spark):
    good = spark.createDataFrame([("TRN12",), ("12TRN3",)], "a string")
    assert sorted(r[0] for r in good.select(text.parse_prefixed_number("a", "TRN")).collect()) == [12, 123]
    bad = spark.createDataFrame([("TRNxTRN",)], "a string")
    with pytest.raises(Exception):
        bad.select(text.parse_prefixed_number("a", "TRN")).collect()


def test_run_date_stamp():
    import datetime as dt
    assert text.run_date_stamp(dt.date(2025, 6, 2)) == "6-2-2025"
    assert text.run_date_stamp(dt.date(2024, 10, 14)) == "10-14-2024"


def test_parse_prefixed_number_rejects_text_without_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        bad = spark.createDataFrame([("TRN7",), ("TRN-x",)], "a string")
        with pytest.raises(Exception):
            bad.select(text.parse_prefixed_number("a", "TRN")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
