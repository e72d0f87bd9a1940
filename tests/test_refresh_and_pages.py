"""File refresh, ordered pages and flattening, on rows built here (values made up)."""

from pyspark.sql import functions as F

from parcelforge import schemas
from parcelforge.functions.nested import flatten
from parcelforge.operators.joins import left_join_suffixed, refresh_file
from parcelforge.operators.ordered import ordered_page
from tests.conftest import rows


def test_refresh_file_worked_example(spark):
    old = spark.createDataFrame([(1, "x", "A", 1), (2, "y", "B", 2)],
                                "parcel_id long, note string, owner string, seq long")
    new = spark.createDataFrame([(1, "C", 3), (1, "D", 4), (3, "E", 5)],
                                "parcel_id_old long, owner string, seq long")
    got = refresh_file(old, new, "parcel_id", "parcel_id_old")
    assert got.columns == ["parcel_id", "note", "parcel_id_old", "owner"]
    assert rows(got) == [("1", "x", 1, "C"), ("2", "y", None, None)]


def test_left_join_suffixed(spark):
    a = spark.createDataFrame([(1, "a", 0)], "k int, v string, only_a int")
    b = spark.createDataFrame([(1, "b")], "k int, v string")
    got = left_join_suffixed(a, b, ["k"], ("_1", "_2"))
    assert sorted(got.columns) == ["k", "only_a", "v_1", "v_2"]


def test_ordered_page(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(1, 101)], "id long")
    ids = sorted(i * 7 % 101 for i in range(1, 101))
    for offset, size in [(0, 10), (95, 10), (100, 10)]:
        got = [r[0] for r in ordered_page(df, "id", offset, size, ranges=4).orderBy("id").collect()]
        assert got == ids[offset:offset + size]


def test_flatten_address_points(spark):
    point = (7, "Feature", ("Point", "[1, 2]"), (7, "LAKEVIEW CITY", "K", "1", "MAIN", None, "00001"))
    flat = flatten(spark.createDataFrame([point], schemas.ADDRESS_POINTS))
    assert "properties.PRINTKEY" in flat.columns and "geometry.coordinates" in flat.columns
    assert flat.select(F.col("`properties.ZIPCODE`")).first()[0] == "00001"
