"""Text rules shared by the name, street and account formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value when it is the whole (stripped) cell.  Only this exact
# lower-case spelling counts; "NaN" and "Nan" are ordinary text.
MISSING_TOKEN = "nan"

# Leading or trailing Unicode white space (tabs, no-break spaces and the like, not only ' ').
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def present(c: Column | str) -> Column:
    """The stripped value when it is present, else null.

    A value is present when, stripped, it is neither empty nor exactly the missing token.
    """
    s = strip_ws(c)
    return F.when((s != "") & (s != MISSING_TOKEN), s)


def join_present(*cols: Column | str, sep: str = " ") -> Column:
    """Join the present, stripped parts with `sep`; '' when none is present."""
    return F.concat_ws(sep, *[present(c) for c in cols])


def last_word(c: Column | str) -> Column:
    """Last white-space-separated word of a present value, else null."""
    return F.nullif(F.regexp_extract(present(c), r"(?U)(\S+)$", 1), F.lit(""))


def equals_ignore_case(a: Column, b: Column) -> Column:
    """Whether two texts are equal ignoring letter case."""
    return F.upper(a) == F.upper(b)


# A roll account number has this many characters; any other value gets one leading zero.
ACCOUNT_LENGTH = 12


def account_number(account_nbr: Column | str) -> Column:
    """The extract's account number: a null account reads as one space."""
    return F.coalesce(col(account_nbr), F.lit(" "))


def pad_account_number(c: Column | str) -> Column:
    """Leave a 12-character value as it is; put exactly one '0' before any other value.

    This is deliberately not `lpad`: a 13-character value grows to 14 and a single space
    becomes '0 '.  Null stays null.
    """
    c = col(c)
    return F.when(F.length(c) == ACCOUNT_LENGTH, c).otherwise(F.concat(F.lit("0"), c))


def prefixed_key(prefix: str, c: Column | str) -> Column:
    """An id as decimal text behind a fixed prefix, e.g. 'TR' + parcel id."""
    return F.concat(F.lit(prefix), col(c).cast("string"))


def parse_prefixed_number(c: Column | str, prefix: str) -> Column:
    """Delete every occurrence of `prefix` and read the rest as a whole number.

    Text that is not a number raises an error instead of being skipped, whatever the
    session's ANSI setting; null stays null.
    """
    c = col(c)
    parsed = F.replace(c, F.lit(prefix), F.lit("")).try_cast("long")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not an account number: "), c))).otherwise(parsed)


def yyyymmdd(c: Column | str) -> Column:
    """A date or timestamp as eight-digit text; null stays null."""
    return F.date_format(F.to_date(col(c)), "yyyyMMdd")


def run_date_stamp(run_date) -> str:
    """Month-day-year without zero padding, as used in import file names (e.g. 6-2-2025)."""
    return f"{run_date.month}-{run_date.day}-{run_date.year}"
