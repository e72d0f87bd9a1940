"""The text and address rules as SQL expressions (DuckDB dialect).

They state the same rules as the Column functions in `text` and `addresses`, written
independently, and are used to build the SQL that each query's result is checked against.
"""

# Unicode white space: ASCII controls \t to \r, U+0085 and every space, line or paragraph
# separator (\pZ), the same set as Java's (?U)\s.
WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
NON_WS = r"[^\t\n\x0B\f\r\x{85}\pZ]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def present(x: str) -> str:
    return f"(CASE WHEN {strip(x)} NOT IN ('', 'nan') THEN {strip(x)} END)"


def owner_name(p: str = "") -> str:
    first, initial, last = (f"{p}owner_first_name", f"{p}owner_initial_name", f"{p}owner_last_name")
    return (f"(CASE WHEN {present(first)} IS NOT NULL "
            f"THEN concat_ws(' ', {present(first)}, {present(initial)}, {present(last)}) "
            f"ELSE coalesce({present(last)}, '') END)")


def owner_street(p: str = "") -> str:
    street, suffix = f"{p}mail_st_rt", f"{p}own_mail_st_suff"
    last = f"regexp_extract({present(street)}, '({NON_WS}+)$', 1)"
    repeated = f"coalesce(upper({last}) = upper({present(suffix)}), false)"
    return (f"concat_ws(' ', {present(p + 'mail_st_nbr')}, {present(p + 'prefix_dir')}, "
            f"{present(street)}, (CASE WHEN NOT {repeated} THEN {present(suffix)} END), "
            f"{present(p + 'post_dir')})")


def owner_city_line(p: str = "") -> str:
    return (f"concat_ws(' ', {present(p + 'mail_city')} || ',', {present(p + 'own_mail_state')}, "
            f"{present(p + 'mail_zip')}, {present(p + 'own_unit_name')}, {present(p + 'own_unit_nbr')})")


def owner_label(p: str = "") -> str:
    return f"concat_ws(chr(10), {owner_name(p)}, {owner_street(p)}, {owner_city_line(p)})"


def property_street(p: str = "properties.") -> str:
    return f"concat_ws(' ', {p}ST_NUMBER, {p}ST_NAME, {p}SUFFIX)"


def padded(x: str) -> str:
    return f"(CASE WHEN length({x}) = 12 THEN {x} ELSE '0' || {x} END)"


CURRENT_YEAR = "(SELECT max(roll_yr) FROM assessment)"
FINAL_YEAR = "(SELECT max(roll_yr) - 1 FROM assessment)"
FIRST_IMPORT = "(SELECT min(import_date) FROM import_history)"
LATEST_IMPORT = "(SELECT max(import_date) FROM import_history)"
CITY = "'LAKEVIEW CITY'"

OWNER_FIELDS_SQL = (
    "owner_type, owner_first_name, owner_initial_name, owner_last_name, owner_name_suffix, "
    "secondary_name, prefix_dir, mail_st_nbr, mail_st_rt, own_mail_st_suff, post_dir, mail_city, "
    "own_mail_state, mail_country, mail_zip, po_box, own_unit_name, own_unit_nbr, "
    "owner_addl_addr, desig_status")

PRIMARY_OWNERS = f"""
SELECT o.swis, o.parcel_id, o.owner_id AS powner_id, {', '.join('o.' + c.strip() for c in OWNER_FIELDS_SQL.split(','))},
       CAST(x.sale_date AS DATE) AS sale_date
FROM owners o JOIN parcel_to_owner x
  ON o.swis = x.swis AND o.parcel_id = x.parcel_id AND o.owner_id = x.owner_id
WHERE o.owner_type = 'P' AND x.ranking_by_roll_yr = 1 AND x.roll_yr = {CURRENT_YEAR}
"""

CROSSWALK = f"""
SELECT county_record_id, arg_max(ce_account_number, seq) AS ce_account_number
FROM import_history WHERE import_date = {FIRST_IMPORT} GROUP BY county_record_id
"""

HIGH_WATER_MARK = """
SELECT coalesce(max(CAST(replace(ce_account_number, 'TRN', '') AS BIGINT)), 0) AS high_water_mark
FROM crosswalk
"""
