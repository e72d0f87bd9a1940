"""Streams fed in steps, with repeats and a restart between the steps.

Change and address rows are made up for the tests.
"""

import datetime as dt

from parcelforge import schemas
from parcelforge.session import fresh_dir
from parcelforge.streaming import addresses as address_stream
from parcelforge.streaming import changes, ids as id_stream
from parcelforge.streaming.batches import committed_folders
from tests.conftest import rows

T0 = dt.datetime(2024, 3, 1, 9, 30)


def _changes(spark, folder, data):
    spark.createDataFrame(data, schemas.TRACK_MGR).coalesce(1).write.mode("append").parquet(folder)


def test_change_stream_counts_each_change_once(spark):
    source, state = fresh_dir(spark, "test-src"), fresh_dir(spark, "test-stream")
    first = [(1, "100", 7, T0, "parcel", "u"), (2, "100", 7, T0 + dt.timedelta(days=2), "parcel", "u"),
             (3, "101", 8, None, "owner", "u")]
    _changes(spark, source, first)
    changes.run_change_stream(spark, source, state)
    # change 2 again (a redelivery) and a late change 4 whose time precedes change 2
    second = [(2, "100", 7, T0 + dt.timedelta(days=2), "parcel", "u"),
              (4, "100", 7, T0 - dt.timedelta(days=1), "parcel", "u"), (5, "101", 8, T0, "owner", "u")]
    _changes(spark, source, second)
    changes.run_change_stream(spark, source, state)
    got = rows(changes.change_stream_result(spark, state))
    assert got == [("100", 7, 3, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=2), 3),
                   ("101", 8, 2, T0, T0, 1)]


def _point(pid, city="LAKEVIEW CITY", key="K1"):
    return (pid, "Feature", ("Point", "[0, 0]"), (pid, city, key, "1", "MAIN", "ST", "00001"))


def test_id_stream_issues_each_id_one_account(spark):
    source, state = fresh_dir(spark, "test-src"), fresh_dir(spark, "test-stream")
    crosswalk = spark.createDataFrame([(10, "TRN5"), (99, "TRN8")], schemas.CROSSWALK)
    write = (lambda data: spark.createDataFrame(data, schemas.ADDRESS_POINTS).coalesce(1)
             .write.mode("append").parquet(source))
    write([_point(10), _point(3), _point(4), _point(4), _point(50, city="TOWN")])
    id_stream.run_id_stream(spark, source, crosswalk, state)
    write([_point(3), _point(2), _point(11)])
    id_stream.run_id_stream(spark, source, crosswalk, state)
    id_stream.run_id_stream(spark, source, crosswalk, state)
    got = {r["county_record_id"]: (r["ce_account_number"], r["is_new"])
           for r in id_stream.issued_accounts(spark, state).collect()}
    assert set(got) == {10, 3, 4, 2, 11}
    assert got[10] == ("TRN5", False)
    new_numbers = sorted(int(acct[3:]) for acct, is_new in got.values() if is_new)
    assert new_numbers == [9, 10, 11, 12]
    assert id_stream.issued_accounts(spark, state).count() == 5


def test_address_stream_matches_lowest_parcel(spark):
    source, state = fresh_dir(spark, "test-src"), fresh_dir(spark, "test-stream")
    parcel = spark.createDataFrame(
        [(1, "200", "K1"), (2, "100", "K1"), (3, "100", None)], "parcel_id long, swis string, print_key string")
    spark.createDataFrame([_point(7), _point(7), _point(8, key="K9"), _point(9, key=None)],
                          schemas.ADDRESS_POINTS).write.parquet(source)
    address_stream.run_address_match_stream(spark, source, parcel, state)
    address_stream.run_address_match_stream(spark, source, parcel, state)
    assert rows(address_stream.address_matches(spark, state)) == [(7, 2), (8, None), (9, None)]


def test_change_stream_keeps_running_until_stopped(spark):
    source, state = fresh_dir(spark, "test-src"), fresh_dir(spark, "test-stream")
    _changes(spark, source, [(1, "100", 7, T0, "parcel", "u"), (2, "100", 7, T0, "parcel", "u")])
    query = changes.run_change_stream(spark, source, state, available_now=False)
    try:
        query.processAllAvailable()
        _changes(spark, source, [(3, "100", 7, T0 + dt.timedelta(days=5), "parcel", "u")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(changes.change_stream_result(spark, state)) == \
        [("100", 7, 3, T0, T0 + dt.timedelta(days=5), 2)]


def test_change_summary_is_read_from_few_batches(spark, monkeypatch):
    monkeypatch.setattr(changes, "FULL_EVERY", 3)
    source, state = fresh_dir(spark, "test-src"), fresh_dir(spark, "test-stream")
    for day in range(7):  # parcel 7 changes every day, parcel 8 only on the first
        _changes(spark, source, [(day, "100", 7, T0 + dt.timedelta(days=day), "parcel", "u")]
                 + [(100, "100", 8, T0, "parcel", "u")] * (day == 0))
    changes.run_change_stream(spark, source, state, files_per_batch=1)
    committed = committed_folders(spark, f"{state}/summaries")
    assert len(committed) >= 7
    assert len(committed_folders(spark, f"{state}/summaries", 3)) <= 3
    assert rows(changes.change_stream_result(spark, state)) == [
        ("100", 7, 7, T0, T0 + dt.timedelta(days=6), 7), ("100", 8, 1, T0, T0, 1)]
