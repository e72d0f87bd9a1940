"""Operators against brute-force versions, under different partitionings."""

import random

import pytest

from parcelforge.operators.dedupe import first_per_key, rows_at_max
from parcelforge.operators.ordered import max_before, number_rows


def _sample(seed=7, n=400):
    rnd = random.Random(seed)
    keys = ["a", "b", None, "hot"]
    out = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else rnd.choice(keys)
        out.append((key, rnd.choice([None, 1, 2, 3]), rnd.choice([None, "x", "y", "z"]), i))
    return out


def test_first_per_key_matches_brute_force(spark):
    data = _sample()
    df = spark.createDataFrame(data, "k string, a int, b string, id int").repartition(5)
    got = {r["k"]: tuple(r) for r in first_per_key(df, ["k"], ["a", "b", "id"]).collect()}

    def sort_key(row):
        return tuple((v is None, v if v is not None else 0) for v in (row[1], row[2], row[3]))
    expected = {}
    for row in data:
        if row[0] not in expected or sort_key(row) < sort_key(expected[row[0]]):
            expected[row[0]] = row
    assert got == expected


def test_first_per_key_is_idempotent(spark):
    df = spark.createDataFrame(_sample(), "k string, a int, b string, id int")
    once = first_per_key(df, ["k"], ["a", "id"])
    twice = first_per_key(once, ["k"], ["a", "id"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_rows_at_max_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [("p", 1, "A"), ("p", 2, "B"), ("p", 2, "C"), ("q", None, "D"), ("q", 1, "E"), (None, 5, "F")],
        "k string, c int, v string")
    got = sorted(r["v"] for r in rows_at_max(df, ["k"], "c").collect())
    assert got == ["B", "C", "E"]


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_number_rows_is_gap_free_in_order(spark, ranges):
    ids = random.Random(3).sample(range(10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    got = sorted((r["id"], r["row_no"]) for r in number_rows(df, "id", ranges=ranges).collect())
    assert got == [(i, n) for n, i in enumerate(sorted(ids), start=1)]


def test_number_rows_of_nothing(spark):
    df = spark.createDataFrame([], "id long")
    assert number_rows(df, "id", ranges=4).count() == 0


@pytest.mark.parametrize("ranges", [1, 4])
def test_max_before_matches_running_max(spark, ranges):
    rnd = random.Random(11)
    data = [(i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(300)]
    df = spark.createDataFrame(data, "id long, v int").repartition(6)
    got = dict((r["id"], r["m"]) for r in max_before(df, "id", "v", "m", ranges).collect())
    best = None
    for i, v in data:
        assert got[i] == best, i
        if v is not None:
            best = v if best is None else max(best, v)


def test_no_python_udf_in_operator_plans(spark):
    df = spark.createDataFrame(_sample(), "k string, a int, b string, id int")
    plan = first_per_key(df, ["k"], ["a", "id"])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial" in plan.lower() or "Partial" in plan
