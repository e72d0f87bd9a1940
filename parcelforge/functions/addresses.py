"""Owner names, street lines and three-line mailing labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelforge.functions.text import col, equals_ignore_case, join_present, last_word, present


def owner_name(first: Column | str = "owner_first_name",
               initial: Column | str = "owner_initial_name",
               last: Column | str = "owner_last_name") -> Column:
    """First, initial and last name.

    With a present first name: the present parts joined by one space.  Without one: only the
    present last name, even when an initial exists, or '' when the last name is missing too.
    """
    return F.when(present(first).isNotNull(), join_present(first, initial, last)) \
        .otherwise(F.coalesce(present(last), F.lit("")))


def property_street(number: Column | str = "properties.ST_NUMBER",
                    name: Column | str = "properties.ST_NAME",
                    suffix: Column | str = "properties.SUFFIX") -> Column:
    """Number, name and suffix as the county writes them: non-null parts joined by a space.

    Nothing is stripped and blank or 'nan' text counts as a part; '' when all are null.
    """
    return F.concat_ws(" ", col(number), col(name), col(suffix))


def owner_street(number: Column | str = "mail_st_nbr", prefix: Column | str = "prefix_dir",
                 street: Column | str = "mail_st_rt", suffix: Column | str = "own_mail_st_suff",
                 post: Column | str = "post_dir") -> Column:
    """Present parts of the owner's street in order, skipping a suffix the street already ends in.

    The suffix is dropped only when a street is present and its last word equals the suffix
    ignoring case (`OAK ST` + `St` gives `OAK ST`); with no street the suffix is kept.
    """
    repeated = F.coalesce(equals_ignore_case(last_word(street), present(suffix)), F.lit(False))
    kept_suffix = F.when(~repeated, present(suffix))
    return F.concat_ws(" ", present(number), present(prefix), present(street), kept_suffix,
                       present(post))


def owner_city_line(city: Column | str = "mail_city", state: Column | str = "own_mail_state",
                    zip_code: Column | str = "mail_zip", unit_name: Column | str = "own_unit_name",
                    unit_nbr: Column | str = "own_unit_nbr") -> Column:
    """City followed by a comma, then state, ZIP and the unit, all present parts joined by a space.

    The unit comes after the ZIP, as on the labels the office has always printed.
    """
    return F.concat_ws(" ", F.concat(present(city), F.lit(",")), present(state), present(zip_code),
                       present(unit_name), present(unit_nbr))


def owner_mailing_label(prefix: str = "") -> Column:
    """Owner name, owner street and city line joined by line feeds; empty lines are kept.

    `prefix` selects owner columns carrying a name prefix.
    """
    c = (lambda name: F.col(prefix + name))
    return F.concat_ws(
        "\n",
        owner_name(c("owner_first_name"), c("owner_initial_name"), c("owner_last_name")),
        owner_street(c("mail_st_nbr"), c("prefix_dir"), c("mail_st_rt"), c("own_mail_st_suff"),
                     c("post_dir")),
        owner_city_line(c("mail_city"), c("own_mail_state"), c("mail_zip"), c("own_unit_name"),
                        c("own_unit_nbr")),
    )


def property_mailing_label(name: Column, street: Column, zip_code: Column, city: str,
                           state: str) -> Column:
    """Owner name, property street and '<city>, <state> <ZIP>'; the ZIP part is left out when null."""
    return F.concat_ws("\n", name, street, F.concat_ws(" ", F.lit(f"{city}, {state}"), zip_code))
