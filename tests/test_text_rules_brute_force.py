"""The name, street and label rules against plain Python statements of the same rules, over
random rows mixing white space, no-break spaces, 'nan' spellings and repeated suffixes.
All values are made up for the test."""

import random

from pyspark.sql import functions as F

from parcelforge.functions import addresses, text

WHITE = [" ", "\t", "\u00a0", "\u2003", "\u3000", ""]
WORDS = ["Oak", "OAK ST", "St", "st", "nan", "NaN", "Nan", "Élan", "12", "N", "Apt", "", "  "]


def _value(rnd):
    if rnd.random() < 0.15:
        return None
    return rnd.choice(WHITE) + rnd.choice(WORDS) + rnd.choice(WHITE)


def _strip(v):
    # Unicode white space as Java's (?U)\s knows it
    ws = set("\t\n\x0b\x0c\r \x85\u00a0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200b)}
    i, j = 0, len(v)
    while i < j and v[i] in ws:
        i += 1
    while j > i and v[j - 1] in ws:
        j -= 1
    return v[i:j]


def _present(v):
    if v is None:
        return None
    s = _strip(v)
    return s if s not in ("", "nan") else None


def _name(first, initial, last):
    if _present(first) is None:
        return _present(last) or ""
    return " ".join(p for p in (_present(first), _present(initial), _present(last)) if p is not None)


def _street(nbr, prefix, street, suffix, post):
    s, x = _present(street), _present(suffix)
    if s is not None and x is not None and s.split()[-1].upper() == x.upper():
        x = None
    return " ".join(p for p in (_present(nbr), _present(prefix), s, x, _present(post)) if p is not None)


def _city_line(city, state, zip_code, unit_name, unit_nbr):
    parts = [_present(city) + "," if _present(city) is not None else None,
             _present(state), _present(zip_code), _present(unit_name), _present(unit_nbr)]
    return " ".join(p for p in parts if p is not None)


COLS = ["owner_first_name", "owner_initial_name", "owner_last_name", "mail_st_nbr", "prefix_dir",
        "mail_st_rt", "own_mail_st_suff", "post_dir", "mail_city", "own_mail_state", "mail_zip",
        "own_unit_name", "own_unit_nbr", "acct"]


def test_rules_match_plain_python(spark):
    rnd = random.Random(20240205)
    data = [tuple(_value(rnd) for _ in COLS) for _ in range(600)]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in COLS))
    got = df.select(addresses.owner_name().alias("name"), addresses.owner_street().alias("street"),
                    addresses.owner_city_line().alias("city"),
                    addresses.owner_mailing_label().alias("label"),
                    text.pad_account_number("acct").alias("padded"),
                    F.monotonically_increasing_id().alias("_order")).orderBy("_order").collect()
    for row, r in zip(data, got):
        v = dict(zip(COLS, row))
        name = _name(v["owner_first_name"], v["owner_initial_name"], v["owner_last_name"])
        street = _street(v["mail_st_nbr"], v["prefix_dir"], v["mail_st_rt"], v["own_mail_st_suff"], v["post_dir"])
        city = _city_line(v["mail_city"], v["own_mail_state"], v["mail_zip"], v["own_unit_name"], v["own_unit_nbr"])
        acct = v["acct"]
        assert (r["name"], r["street"], r["city"]) == (name, street, city), row
        assert r["label"] == f"{name}\n{street}\n{city}"
        assert r["padded"] == (None if acct is None else acct if len(acct) == 12 else "0" + acct)
