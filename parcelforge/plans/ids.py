"""Stable account numbers for county address records.

The crosswalk maps a county record id to the account number it received in the first
property import.  A record found there keeps its account for ever; any other record gets the
next number after the highest one ever issued, in ascending id order and without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelforge.functions import sql_text as _q
from parcelforge.functions.text import parse_prefixed_number
from parcelforge.operators.ordered import max_before, number_rows
from parcelforge.sources.crosswalks import current_crosswalk, write_entries
from parcelforge.sources.versions import ConcurrentRunError, VersionLog

# Account numbers are this prefix followed by a decimal number.
ACCOUNT_PREFIX = "TRN"


def first_import(import_history: DataFrame) -> DataFrame:
    """Rows of the earliest import file."""
    return import_history.where(
        F.col("import_date") == import_history.agg(F.min("import_date")).scalar())


def latest_import(import_history: DataFrame) -> DataFrame:
    """Rows of the latest import file."""
    return import_history.where(
        F.col("import_date") == import_history.agg(F.max("import_date")).scalar())


def id_crosswalk(import_history: DataFrame) -> DataFrame:
    """County record id -> account number of the first import; the last line wins on repeats."""
    return first_import(import_history).groupBy("county_record_id").agg(
        F.max_by("ce_account_number", "seq").alias("ce_account_number"))


def high_water_mark(crosswalk: DataFrame) -> DataFrame:
    """One row: the largest number among crosswalk accounts, retired ones included; 0 if empty.

    Every 'TRN' is deleted and the rest read as a decimal integer.  Text that is not a number
    raises an error rather than being skipped, because skipping could reissue a number.
    """
    number = parse_prefixed_number("ce_account_number", ACCOUNT_PREFIX)
    return crosswalk.agg(F.coalesce(F.max(number), F.lit(0).cast("bigint")).alias("high_water_mark"))


def city_ids(address_points: DataFrame, municipality: str | None) -> DataFrame:
    """Distinct address point ids of one municipality, or of all when it is None."""
    points = address_points
    if municipality is not None:
        points = points.where(F.col("properties.MCDNAME") == municipality)
    return points.select("id").distinct()


def lookup_existing_ids(ids: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each id with its earlier account number, or null when it has none."""
    return ids.join(crosswalk.withColumnRenamed("county_record_id", "id"), "id", "left")


def unmatched_records(ids: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Ids absent from the crosswalk: they need new account numbers."""
    return ids.join(crosswalk.withColumnRenamed("county_record_id", "id"), "id", "left_anti")


def retired_accounts(crosswalk: DataFrame, address_points: DataFrame) -> DataFrame:
    """Crosswalk entries whose county record exists in no municipality; they stay reserved."""
    gone = city_ids(address_points, None).withColumnRenamed("id", "county_record_id")
    return crosswalk.join(gone, "county_record_id", "left_anti")


def assign_stable_ids(ids: DataFrame, crosswalk: DataFrame, ranges: int | None = None) -> DataFrame:
    """Account number of each id: known ids keep theirs, new ids continue after the maximum.

    `ids` has one column `id`, distinct; a null id is an error.  New ids are numbered h+1, h+2, ... in ascending id
    order, h being the crosswalk's high-water mark, with a numbering by ranges that has no
    single-task step.  A number depends on the ids alone, so a retried task cannot hand out a
    different one.
    """
    checked = ids.select(F.when(F.col("id").isNull(), F.raise_error(F.lit("a county record id is null")))
                         .otherwise(F.col("id")).alias("id"))
    known = checked.join(crosswalk.withColumnRenamed("county_record_id", "id"), "id", "left")
    old = known.where(F.col("ce_account_number").isNotNull()).select(
        F.col("id").alias("county_record_id"), "ce_account_number", F.lit(False).alias("is_new"))
    fresh = number_rows(known.where(F.col("ce_account_number").isNull()).select("id"), "id",
                        "row_no", ranges)
    mark = high_water_mark(crosswalk).scalar()
    new = fresh.select(
        F.col("id").alias("county_record_id"),
        F.concat(F.lit(ACCOUNT_PREFIX), (mark + F.col("row_no")).cast("string")).alias("ce_account_number"),
        F.lit(True).alias("is_new"))
    return old.unionByName(new)


def issued_entries(assigned: DataFrame) -> DataFrame:
    """The accounts just issued, as crosswalk entries."""
    return assigned.where("is_new").select("county_record_id", "ce_account_number")


def updated_crosswalk(crosswalk: DataFrame, assigned: DataFrame) -> DataFrame:
    """Every earlier entry, retired ids included, plus the accounts just issued."""
    return crosswalk.select("county_record_id", "ce_account_number").unionByName(issued_entries(assigned))


def crosswalk_conflicts(import_history: DataFrame) -> DataFrame:
    """Ids with several accounts and accounts shared by several ids, over all import files.

    The pairs are made distinct first; each side is counted with a map-side aggregate and
    only the keys with more than one partner collect their partners' list.
    """
    pairs = import_history.select("county_record_id", "ce_account_number").distinct()

    def several(key: str, partner: str) -> DataFrame:
        keys = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
        return (pairs.join(keys, key, "left_semi").groupBy(key)
                .agg(F.sort_array(F.collect_list(partner)).alias("_partners")))

    by_id = several("county_record_id", "ce_account_number").select(
        F.lit("id").alias("kind"), F.col("county_record_id").cast("string").alias("value"),
        F.col("_partners").alias("others"))
    by_account = several("ce_account_number", "county_record_id").select(
        F.lit("account").alias("kind"), F.col("ce_account_number").alias("value"),
        F.transform("_partners", lambda x: x.cast("string")).alias("others"))
    return by_id.unionByName(by_account)


def assign_and_publish(ids: DataFrame, first_crosswalk: DataFrame, root: str,
                       ranges: int | None = None, attempts: int = 1) -> DataFrame:
    """Assign accounts to `ids` and publish those issued as the next crosswalk version.

    The run starts from the newest committed crosswalk below `root` (or from
    `first_crosswalk` when there is none), stores its assignments, and commits the accounts it
    issued in one step; the first version also holds `first_crosswalk`.  A second writer that started from the same version cannot commit;
    it starts again from the new version up to `attempts` times in all, then fails.
    Returns the stored assignments.
    """
    spark = ids.sparkSession
    log = VersionLog(spark, root)
    for attempt in range(1, attempts + 1):
        base, crosswalk = current_crosswalk(log, first_crosswalk)
        name, folder = log.new_run()
        assign_stable_ids(ids, crosswalk, ranges).write.parquet(f"{folder}/assigned")
        assigned = spark.read.parquet(f"{folder}/assigned")
        write_entries(log, base, folder, issued_entries(assigned) if base else updated_crosswalk(crosswalk, assigned))
        try:
            log.commit(base, name)
            break
        except ConcurrentRunError:
            if attempt == attempts:
                raise
    return assigned


def account_number_gaps(import_history: DataFrame, ranges: int | None = None) -> DataFrame:
    """Ranges of account numbers never issued below the highest one, over all import files.

    Accounts of the form 'TRN' followed by digits are read as numbers (others are ignored;
    `import_validation` reports them).  For each issued number after a gap: gap_start and
    gap_end, the first and last missing number, and missing, their count.  Numbering starts
    at 1; numbers beyond 64 bits are ignored too.  The previous issued number comes from a range-partitioned running maximum, so no
    step holds all numbers in one task.
    """
    numbers = (import_history.where(F.col("ce_account_number").rlike(rf"^{ACCOUNT_PREFIX}[0-9]+\z"))
               .select(F.substring("ce_account_number", len(ACCOUNT_PREFIX) + 1, 1 << 30)
                       .try_cast("long").alias("number")).where("number IS NOT NULL").distinct())
    previous = max_before(numbers, "number", "number", "previous", ranges)
    start = F.coalesce(F.col("previous"), F.lit(0).cast("long")) + 1
    return (previous.where(F.col("number") > start)
            .select(start.alias("gap_start"), (F.col("number") - 1).alias("gap_end"),
                    (F.col("number") - start).alias("missing")))

# SQL (DuckDB) stating what the account-number queries return. ---------------------------

_CITY_IDS = f"SELECT DISTINCT id FROM address_points WHERE properties.MCDNAME = {_q.CITY}"

ID_CROSSWALK_SQL = _q.CROSSWALK

ID_HIGH_WATER_MARK_SQL = f"WITH crosswalk AS ({_q.CROSSWALK}) {_q.HIGH_WATER_MARK}"

LOOKUP_EXISTING_IDS_SQL = f"""
WITH crosswalk AS ({_q.CROSSWALK})
SELECT i.id, c.ce_account_number FROM ({_CITY_IDS}) i
LEFT JOIN crosswalk c ON c.county_record_id = i.id
"""

UNMATCHED_RECORDS_SQL = f"""
WITH crosswalk AS ({_q.CROSSWALK})
SELECT id FROM ({_CITY_IDS}) i WHERE id NOT IN (SELECT county_record_id FROM crosswalk)
"""

RETIRED_ACCOUNTS_SQL = f"""
WITH crosswalk AS ({_q.CROSSWALK})
SELECT * FROM crosswalk WHERE county_record_id NOT IN (SELECT id FROM address_points)
"""

ASSIGN_STABLE_IDS_SQL = f"""
WITH crosswalk AS ({_q.CROSSWALK}),
mark AS ({_q.HIGH_WATER_MARK}),
ids AS ({_CITY_IDS}),
fresh AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM ids
          WHERE id NOT IN (SELECT county_record_id FROM crosswalk))
SELECT i.id AS county_record_id,
       coalesce(c.ce_account_number, 'TRN' || CAST((SELECT high_water_mark FROM mark) + f.n AS VARCHAR))
         AS ce_account_number,
       c.ce_account_number IS NULL AS is_new
FROM ids i LEFT JOIN crosswalk c ON c.county_record_id = i.id LEFT JOIN fresh f ON f.id = i.id
"""

CROSSWALK_CONFLICTS_SQL = """
SELECT 'id' AS kind, CAST(county_record_id AS VARCHAR) AS value,
       list_sort(list(DISTINCT ce_account_number)) AS others
FROM import_history GROUP BY county_record_id HAVING count(DISTINCT ce_account_number) > 1
UNION ALL
SELECT 'account' AS kind, ce_account_number AS value,
       list_transform(list_sort(list(DISTINCT county_record_id)), lambda x: CAST(x AS VARCHAR)) AS others
FROM import_history GROUP BY ce_account_number HAVING count(DISTINCT county_record_id) > 1
"""

UPDATED_CROSSWALK_SQL = f"""
SELECT county_record_id, ce_account_number FROM ({ID_CROSSWALK_SQL})
UNION ALL
SELECT county_record_id, ce_account_number FROM ({ASSIGN_STABLE_IDS_SQL}) WHERE is_new
"""

ACCOUNT_NUMBER_GAPS_SQL = """
WITH n AS (SELECT DISTINCT CAST(substr(ce_account_number, 4) AS BIGINT) AS number FROM import_history
           WHERE regexp_full_match(ce_account_number, 'TRN[0-9]+')),
p AS (SELECT number, coalesce(lag(number) OVER (ORDER BY number), 0) + 1 AS gap_start FROM n)
SELECT gap_start, number - 1 AS gap_end, number - gap_start AS missing FROM p WHERE number > gap_start
"""
