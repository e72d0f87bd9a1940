"""County address points: street lines, delivery counts, page plans and parcel matching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelforge.functions import sql_text as _q
from parcelforge.functions.addresses import owner_street, property_street
from parcelforge.functions.text import present, strip_ws
from parcelforge.operators.joins import spread_join
from parcelforge.operators.ordered import OrderedPages, number_rows

log = logging.getLogger(__name__)

# The feature service delivers at most this many features per page.
PAGE_SIZE = 10_000

# Property fields of a served feature besides its id.
PAGE_FIELDS = ("MCDNAME", "PRINTKEY", "ST_NUMBER", "ST_NAME", "SUFFIX", "ZIPCODE")


def mcdname():
    return F.col("properties.MCDNAME")


def printkey():
    return F.col("properties.PRINTKEY")


def in_municipality(address_points: DataFrame, municipality: str | None) -> DataFrame:
    """Points of one municipality (exact text), or all points when it is None."""
    if municipality is None:
        return address_points
    return address_points.where(mcdname() == municipality)


def property_streets(address_points: DataFrame) -> DataFrame:
    """One row per distinct id with its property street line."""
    return address_points.select("id", property_street().alias("proprerty_street")) \
        .dropDuplicates(["id"])


def feature_counts_by_municipality(address_points: DataFrame) -> DataFrame:
    """Per municipality: delivered rows, distinct features, and features without a print key."""
    return address_points.groupBy(mcdname().alias("MCDNAME")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("features"),
        F.countDistinct(F.when(printkey().isNull(), F.col("id"))).alias("without_printkey"))


def feature_page_plan(address_points: DataFrame, municipality: str, page_size: int = PAGE_SIZE,
                      ranges: int | None = None) -> DataFrame:
    """Pages of a paged read in OBJECTID order: offset, size and first and last OBJECTID."""
    ids = in_municipality(address_points, municipality).select("id").distinct()
    numbered = number_rows(ids, "id", "row_no", ranges)
    page = F.floor((F.col("row_no") - 1) / page_size).cast("bigint")
    return numbered.groupBy(page.alias("page_no")).agg(
        F.count(F.lit(1)).alias("features"), F.min("id").alias("first_objectid"),
        F.max("id").alias("last_objectid")).select(
        "page_no", (F.col("page_no") * page_size).alias("result_offset"), "features",
        "first_objectid", "last_objectid")


def page_count(total: int, page_size: int = PAGE_SIZE) -> int:
    """Number of pages a read of `total` features needs."""
    return -(-total // page_size)


def reconcile_counts(address_points: DataFrame, municipality: str, mode: str = "warn") -> DataFrame:
    """Compare the features the service reports with the rows loaded.

    `expected` is the service's count (the distinct ids), `loaded` the delivered rows.  In
    'warn' mode a mismatch is logged and the row returned; in 'fail' mode it raises.
    """
    if mode not in ("warn", "fail"):
        raise ValueError("mode must be 'warn' or 'fail'")
    points = in_municipality(address_points, municipality)
    row = points.agg(F.countDistinct("id").alias("expected"), F.count(F.lit(1)).alias("loaded"),
                     F.countDistinct("id").alias("distinct_loaded")) \
        .withColumn("ok", F.col("expected") == F.col("loaded"))
    result = row.first()
    if not result["ok"]:
        message = (f"{municipality}: service reports {result['expected']} features, "
                   f"{result['loaded']} rows loaded ({result['distinct_loaded']} distinct)")
        if mode == "fail":
            raise RuntimeError(message)
        log.warning(message)
    return row


def approx_distinct_streets(address_points: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty property streets per municipality (HyperLogLog++)."""
    street = F.nullif(property_street(), F.lit(""))
    return address_points.groupBy(mcdname().alias("MCDNAME")).agg(
        F.approx_count_distinct(street, relative_error).cast("double").alias("approx_streets"))


def points_per_print_key(address_points: DataFrame, municipality: str) -> DataFrame:
    """Distinct points of the municipality per non-null print key."""
    return (in_municipality(address_points, municipality)
            .select(printkey().alias("print_key"), "id").where("print_key is not null").distinct()
            .groupBy("print_key").agg(F.count(F.lit(1)).alias("points")))


def address_points_per_parcel(parcel: DataFrame, address_points: DataFrame, municipality: str) -> DataFrame:
    """Per parcel, the number of distinct points of the municipality on its print key."""
    counts = points_per_print_key(address_points, municipality)
    return parcel.select("parcel_id", "print_key").join(counts, "print_key", "left").select(
        "parcel_id", "print_key", F.coalesce("points", F.lit(0).cast("bigint")).alias("points"))


def unmatched_address_points(parcel: DataFrame, address_points: DataFrame, municipality: str) -> DataFrame:
    """Distinct points joining no parcel: 'null_key' without a print key, else 'no_parcel'."""
    points = in_municipality(address_points, municipality).select(
        "id", printkey().alias("PRINTKEY")).distinct()
    keys = parcel.select(F.col("print_key").alias("PRINTKEY")).where("PRINTKEY is not null").distinct()
    return points.join(keys, "PRINTKEY", "left_anti").select(
        "id", "PRINTKEY",
        F.when(F.col("PRINTKEY").isNull(), F.lit("null_key")).otherwise(F.lit("no_parcel")).alias("reason"))


def parcels_without_address(parcel: DataFrame, address_points: DataFrame, municipality: str) -> DataFrame:
    """Parcels whose print key equals no point's print key, null print keys included."""
    keys = in_municipality(address_points, municipality).select(
        printkey().alias("print_key")).where("print_key is not null").distinct()
    return parcel.join(keys, "print_key", "left_anti").select(
        "parcel_id", "swis", "print_key", "loc_st_nbr", "loc_st_name", "loc_mail_st_suff", "loc_zip")


def city_pages(address_points: DataFrame, municipality: str, ranges: int | None = None) -> OrderedPages:
    """The municipality's distinct features with their property fields, to be served in pages by
    ascending OBJECTID (equal to `id`)."""
    features = in_municipality(address_points, municipality).select(
        "id", *[F.col(f"properties.{f}") for f in PAGE_FIELDS]).dropDuplicates(["id"])
    return OrderedPages(features, "id", ranges)


def unmatched_point_candidates(parcel: DataFrame, address_points: DataFrame, municipality: str,
                               block: int = 10_000) -> DataFrame:
    """Parcels at the street address of points whose print key joins no parcel.

    Number, name and suffix are compared in upper case without white space around them; points and
    parcels without a number or name match nothing, and a missing suffix equals an empty one.  One
    row per point and parcel, with `candidates`, the number of parcels that match the point.
    """
    def at_address(rows: DataFrame, number: str, name: str, suffix: str, *columns) -> DataFrame:
        parts = {"_number": number, "_name": name, "_suffix": suffix}
        return rows.select(*columns, *[F.coalesce(F.upper(strip_ws(c)), F.lit("")).alias(k) for k, c in parts.items()]) \
            .where("_number != '' AND _name != ''")

    lost = unmatched_address_points(parcel, address_points, municipality).select("id", "PRINTKEY")
    streets = in_municipality(address_points, municipality).select("id", "properties").dropDuplicates(["id"])
    points = at_address(lost.join(streets, "id"), "properties.ST_NUMBER", "properties.ST_NAME", "properties.SUFFIX",
                        "id", lost["PRINTKEY"])
    parcels = at_address(parcel, "loc_st_nbr", "loc_st_name", "loc_mail_st_suff", "parcel_id",
                         F.col("print_key").alias("parcel_key"))
    return spread_join(points, parcels, ["_number", "_name", "_suffix"], "candidates", block).select(
        "id", "PRINTKEY", "parcel_id", F.col("parcel_key").alias("print_key"), "candidates")


def parcel_property_addresses(parcel: DataFrame, address_points: DataFrame, municipality: str) -> DataFrame:
    """Property address of every parcel, from the county where it has one, else from the roll.

    The county's is that of the lowest point id with the parcel's print key and a street name.  The
    roll's street leaves out a suffix that its name ends in already.  `source` tells which was
    taken: 'county', 'roll' or 'none'.
    """
    county = (in_municipality(address_points, municipality)
              .where(printkey().isNotNull() & present("properties.ST_NAME").isNotNull())
              .groupBy(printkey().alias("print_key"))
              .agg(F.min(F.struct("id", property_street().alias("street"), F.col("properties.ZIPCODE").alias("zip")))
                   .alias("point")))
    roll_street = owner_street("loc_st_nbr", "loc_prefix_dir", "loc_st_name", "loc_mail_st_suff", "loc_post_dir")
    from_county, from_roll = F.col("point").isNotNull(), present("loc_st_name").isNotNull()
    return parcel.join(county, "print_key", "left").select(
        "parcel_id", "print_key",
        F.when(from_county, F.col("point.street")).when(from_roll, roll_street).alias("proprerty_street"),
        F.when(from_county, F.col("point.zip")).when(from_roll, F.col("loc_zip")).alias("property_zip"),
        F.when(from_county, F.lit("county")).when(from_roll, F.lit("roll")).otherwise(F.lit("none")).alias("source"))


# SQL (DuckDB) stating what the address-point queries return. -----------------------------

_CITY_POINTS = f"SELECT * FROM address_points WHERE properties.MCDNAME = {_q.CITY}"

PROPERTY_STREETS_SQL = f"SELECT DISTINCT id, {_q.property_street()} AS proprerty_street FROM address_points"

FEATURE_COUNTS_BY_MUNICIPALITY_SQL = """
SELECT properties.MCDNAME AS MCDNAME, count(*) AS rows, count(DISTINCT id) AS features,
       count(DISTINCT CASE WHEN properties.PRINTKEY IS NULL THEN id END) AS without_printkey
FROM address_points GROUP BY properties.MCDNAME
"""

FEATURE_PAGE_PLAN_SQL = f"""
WITH n AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS r FROM (SELECT DISTINCT id FROM ({_CITY_POINTS})))
SELECT r // 10000 AS page_no, (r // 10000) * 10000 AS result_offset, count(*) AS features,
       min(id) AS first_objectid, max(id) AS last_objectid
FROM n GROUP BY r // 10000
"""

RECONCILE_COUNTS_SQL = f"""
SELECT count(DISTINCT id) AS expected, count(*) AS loaded, count(DISTINCT id) AS distinct_loaded,
       count(DISTINCT id) = count(*) AS ok
FROM ({_CITY_POINTS})
"""

ADDRESS_POINTS_PER_PARCEL_SQL = f"""
SELECT p.parcel_id, p.print_key, coalesce(c.points, 0) AS points FROM parcel p
LEFT JOIN (SELECT properties.PRINTKEY AS k, count(DISTINCT id) AS points FROM ({_CITY_POINTS})
           GROUP BY properties.PRINTKEY) c ON c.k = p.print_key
"""

UNMATCHED_ADDRESS_POINTS_SQL = f"""
SELECT DISTINCT id, properties.PRINTKEY AS PRINTKEY,
       CASE WHEN properties.PRINTKEY IS NULL THEN 'null_key' ELSE 'no_parcel' END AS reason
FROM ({_CITY_POINTS}) a
WHERE properties.PRINTKEY IS NULL
   OR NOT EXISTS (SELECT 1 FROM parcel p WHERE p.print_key = a.properties.PRINTKEY)
"""

PARCELS_WITHOUT_ADDRESS_SQL = f"""
SELECT parcel_id, swis, print_key, loc_st_nbr, loc_st_name, loc_mail_st_suff, loc_zip FROM parcel p
WHERE NOT EXISTS (SELECT 1 FROM ({_CITY_POINTS}) a WHERE a.properties.PRINTKEY = p.print_key)
"""

ORDERED_PAGE_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS position FROM (
  SELECT DISTINCT id, {', '.join(f'properties.{f} AS {f}' for f in PAGE_FIELDS)} FROM ({_CITY_POINTS})))
SELECT id, position // {PAGE_SIZE} * {PAGE_SIZE} AS result_offset, position, {', '.join(PAGE_FIELDS)} FROM n
"""


def _address_sql(number: str, name: str, suffix: str) -> str:
    return (f"upper({_q.strip(number)}) AS number, upper({_q.strip(name)}) AS name, "
            f"coalesce(upper({_q.strip(suffix)}), '') AS suffix")


UNMATCHED_POINT_CANDIDATES_SQL = f"""
WITH a AS (SELECT DISTINCT u.id, u.PRINTKEY, {_address_sql('c.properties.ST_NUMBER', 'c.properties.ST_NAME', 'c.properties.SUFFIX')}
           FROM ({UNMATCHED_ADDRESS_POINTS_SQL}) u JOIN ({_CITY_POINTS}) c ON c.id = u.id),
p AS (SELECT parcel_id, print_key, {_address_sql('loc_st_nbr', 'loc_st_name', 'loc_mail_st_suff')} FROM parcel)
SELECT a.id, a.PRINTKEY, p.parcel_id, p.print_key, count(*) OVER (PARTITION BY a.id) AS candidates
FROM a JOIN p USING (number, name, suffix) WHERE number <> '' AND name <> ''
"""

PARCEL_PROPERTY_ADDRESSES_SQL = f"""
WITH s AS MATERIALIZED (
  SELECT id, properties.PRINTKEY AS pkey, properties.ST_NAME AS st_name, {_q.property_street()} AS street,
         properties.ZIPCODE AS zip FROM ({_CITY_POINTS})),
c AS (SELECT * FROM s WHERE {_q.present('st_name')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pkey ORDER BY id) = 1),
r AS (SELECT parcel_id, print_key, loc_zip, loc_st_nbr AS mail_st_nbr, loc_prefix_dir AS prefix_dir, loc_st_name AS mail_st_rt,
             loc_mail_st_suff AS own_mail_st_suff, loc_post_dir AS post_dir FROM parcel)
SELECT r.parcel_id, r.print_key,
  CASE WHEN c.pkey IS NOT NULL THEN c.street WHEN {_q.present('mail_st_rt')} IS NOT NULL THEN {_q.owner_street()} END
    AS proprerty_street,
  CASE WHEN c.pkey IS NOT NULL THEN c.zip WHEN {_q.present('mail_st_rt')} IS NOT NULL THEN r.loc_zip END AS property_zip,
  CASE WHEN c.pkey IS NOT NULL THEN 'county' WHEN {_q.present('mail_st_rt')} IS NOT NULL THEN 'roll' ELSE 'none' END AS source
FROM r LEFT JOIN c ON c.pkey = r.print_key
"""
