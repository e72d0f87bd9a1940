"""Declared schemas of the roll, address-point and import tables.

Types are declared, never inferred: account numbers, ZIP codes and print keys are text whose
leading zeros matter, and years, ids and counters are integers.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARCEL = _struct(
    ("parcel_id", L), ("swis", S), ("section", S), ("sub_section", S), ("block", S), ("lot", S),
    ("sub_lot", S), ("suffix", S), ("print_key", S), ("grid_east", I), ("grid_north", I),
    ("loc_prefix_dir", S), ("loc_st_nbr", S), ("loc_st_name", S), ("loc_mail_st_suff", S),
    ("loc_post_dir", S), ("loc_unit_name", S), ("loc_unit_nbr", S), ("loc_muni_name", S),
    ("loc_zip", S), ("account_nbr", S), ("parcel_create_date", D), ("owner_id", L),
)

ASSESSMENT = _struct(
    ("swis", S), ("parcel_id", L), ("active", S), ("roll_yr", I), ("prop_class", S),
    ("roll_section", S), ("bank_code", S), ("mortgage_nbr", S), ("sch_code", S), ("own_code", S),
    ("land_av", L), ("total_av", L), ("descript_1", S), ("descript_2", S), ("descript_3", S),
)

TRACK_MGR = _struct(
    ("change_id", L), ("swis", S), ("parcel_id", L), ("last_modified", TS), ("table_name", S),
    ("user_code", S),
)

OWNER_FIELDS = (
    "owner_type", "owner_first_name", "owner_initial_name", "owner_last_name",
    "owner_name_suffix", "secondary_name", "prefix_dir", "mail_st_nbr", "mail_st_rt",
    "own_mail_st_suff", "post_dir", "mail_city", "own_mail_state", "mail_country", "mail_zip",
    "po_box", "own_unit_name", "own_unit_nbr", "owner_addl_addr", "desig_status",
)

OWNERS = _struct(("owner_id", L), ("swis", S), ("parcel_id", L), *[(c, S) for c in OWNER_FIELDS])

PARCEL_TO_OWNER = _struct(
    ("swis", S), ("parcel_id", L), ("owner_id", L), ("roll_yr", I), ("ranking_by_roll_yr", I),
    ("sale_date", TS),
)

LAND = _struct(
    ("swis", S), ("parcel_id", L), ("roll_yr", I), ("site_nbr", I), ("front", MONEY),
    ("depth", MONEY), ("acres", MONEY),
)

SITE = _struct(
    ("swis", S), ("parcel_id", L), ("roll_yr", I), ("site_nbr", I), ("sewer_type", S),
    ("water_supply", S),
)

RES_BLDG = _struct(
    ("swis", S), ("parcel_id", L), ("roll_yr", I), ("site_nbr", I), ("bldg_style", S),
    ("nbr_bedrooms", I),
)

HISTORICAL = _struct(
    ("swis", S), ("parcel_id", L), ("counter", I), ("pcl_book", S), ("pcl_page", S),
)

DEED_REF = _struct(("swis", S), ("parcel_id", L), ("counter", I), ("book", S), ("page", S))

FEATURE_PROPERTIES = _struct(
    ("OBJECTID", L), ("MCDNAME", S), ("PRINTKEY", S), ("ST_NUMBER", S), ("ST_NAME", S),
    ("SUFFIX", S), ("ZIPCODE", S),
)

GEOMETRY = _struct(("type", S), ("coordinates", S))

ADDRESS_POINTS = _struct(
    ("id", L), ("type", S), ("geometry", GEOMETRY), ("properties", FEATURE_PROPERTIES),
)

# The sixteen columns of a property import file, in file order.  The misspelled
# `proprerty_street` header is part of the file format that consumers read.
IMPORT_COLUMNS = (
    "ce_account_number", "county_record_id", "parcel_id", "print_key", "rps_account_number",
    "owner_last_name", "owner_first_name", "proprerty_street", "property_city",
    "property_state", "property_zip", "owner_street", "owner_city", "owner_zip", "owner_state",
    "account_type",
)

IMPORT_FILE = _struct(
    *[(c, L if c in ("county_record_id", "parcel_id") else S) for c in IMPORT_COLUMNS]
)

IMPORT_HISTORY = _struct(("seq", L), ("import_date", D), *[(f.name, f.dataType) for f in IMPORT_FILE])

# An import file with its line numbers, which decide between lines of one parcel.
NUMBERED_IMPORT = _struct(("seq", L), *[(f.name, f.dataType) for f in IMPORT_FILE])

# The seven columns of the back-office mailing report.
REPORT_COLUMNS = (
    "county_id", "parcel_id", "ce_account_number", "print_key", "account_number",
    "property_mailing_address", "owner_mailing_address",
)

REPORT = _struct(
    ("county_id", L), ("parcel_id", L), ("ce_account_number", S), ("print_key", S),
    ("account_number", S), ("property_mailing_address", S), ("owner_mailing_address", S),
)

# A refreshed import file: the parcel first, then the other fifteen import columns.
REFRESHED_IMPORT = _struct(
    ("parcel_id", L), *[(f.name, f.dataType) for f in IMPORT_FILE if f.name != "parcel_id"]
)

# The same with the date of the first file, which the file it is refreshed from lacks.
DATED_IMPORT = _struct(("parcel_id", L), ("import_date", D), *[(c, S) for c in IMPORT_COLUMNS if c != "parcel_id"])

# Changes that bring an application from one import file to the next.
SYNC = _struct(("county_record_id", L), ("action", S), ("old_account", S), ("new_account", S),
               *[(f.name, f.dataType) for f in IMPORT_FILE if f.name not in ("county_record_id", "ce_account_number")])

CROSSWALK = _struct(("county_record_id", L), ("ce_account_number", S))

TABLES = {
    "parcel": PARCEL,
    "assessment": ASSESSMENT,
    "track_mgr": TRACK_MGR,
    "owners": OWNERS,
    "parcel_to_owner": PARCEL_TO_OWNER,
    "land": LAND,
    "site": SITE,
    "res_bldg": RES_BLDG,
    "historical": HISTORICAL,
    "deed_ref": DEED_REF,
    "address_points": ADDRESS_POINTS,
    "import_history": IMPORT_HISTORY,
}

ROLL_TABLES = (
    "parcel", "assessment", "track_mgr", "owners", "parcel_to_owner", "land", "site", "res_bldg",
    "historical", "deed_ref",
)


def extract_schema() -> T.StructType:
    """Types of the 58 roll extract columns."""
    from parcelforge.plans.roll import EXTRACT_COLUMNS
    ints = {"grid_east": I, "grid_north": I, "roll_yr": I}
    longs = {"parcel_id": L, "powner_id": L, "pa_owner_id": L}
    return _struct(*[(c, ints.get(c) or longs.get(c) or S) for c in EXTRACT_COLUMNS])
