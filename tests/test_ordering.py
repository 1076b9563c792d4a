"""Bounded-group ordering helpers against plain Python on made-up rows."""

import datetime as dt
import random

import pytest

from ledgerlens.operators import ordering
from ledgerlens.operators.ordering import position_in_group, previous_in_group, rank_in_group, running_max_before
from ledgerlens.session import materialize


def test_running_max_before_spans_partitions(spark):
    rnd = random.Random(7)
    rows = [(1 if rnd.random() < 0.8 else 2, i * 3 + rnd.randint(0, 2), rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, rid long, v int")
    got = {(r.g, r.rid): r.before for r in running_max_before(df, ["g"], "rid", "v", "before", partitions=5).collect()}
    for g in (1, 2):
        best = None
        for _, rid, v in sorted((x for x in rows if x[0] == g), key=lambda x: x[1]):
            assert got[(g, rid)] == best
            best = v if best is None else max(best, v)


def test_position_in_group_with_ties_and_null_times(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        ts = None if rnd.random() < 0.05 else t0 + dt.timedelta(days=rnd.randint(0, 3), seconds=rnd.choice([0, 1, 60]))
        rows.append((rnd.choice([1, 1, 1, 2]), i + 1, ts))
    df = spark.createDataFrame(rows, "g int, id long, ts timestamp_ntz")
    got = {r.id: r.position for r in position_in_group(df, ["g"], "ts", "id").collect()}
    for g in (1, 2):
        mine = sorted((x for x in rows if x[0] == g), key=lambda x: (x[2] is None, x[2] or t0, x[1]))
        for pos, x in enumerate(mine, start=1):
            assert got[x[1]] == pos


def test_rank_in_group_matches_row_number(spark):
    from ledgerlens.operators.ordering import rank_in_group
    from pyspark.sql import functions as F
    rnd = random.Random(11)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i, rnd.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id long, v int")
    got = {r.id: r.rank for r in rank_in_group(df, ["g"], [F.desc("v"), F.asc("id")], partitions=6).collect()}
    for g in (1, 2, 3):
        mine = sorted((x for x in rows if x[0] == g), key=lambda x: (-x[2], x[1]))
        for pos, x in enumerate(mine, start=1):
            assert got[x[1]] == pos
    glob = {r.id: r.rank for r in rank_in_group(df, [], [F.desc("v"), F.asc("id")], partitions=6).collect()}
    for pos, x in enumerate(sorted(rows, key=lambda x: (-x[2], x[1])), start=1):
        assert glob[x[1]] == pos


def test_rows_are_computed_once(spark):
    """Finding the ranges must not compute the ranked rows a second time."""
    computed = spark.sparkContext.accumulator(0)

    def counted(i):
        computed.add(1)
        return i % 3, i

    rows = spark.sparkContext.parallelize(range(60), 2).map(counted).toDF("g long, v long")
    assert rank_in_group(rows, ["g"], ["v"]).count() == 60
    assert computed.value == 60


@pytest.mark.parametrize("written", [False, True])
def test_previous_in_group_crosses_partitions(spark, written):
    """Group 2 is large enough to span several partitions; its first row in each takes the value before it."""
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, 2, 2, 2, 2, 2, 3]), i, (rnd.randint(0, 9),)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, id long, v struct<n int>")
    after = previous_in_group(df, ["g"], ["id"], "v", "prev", partitions=8, written=written)
    got = {r.id: r.prev and r.prev.n for r in after.collect()}
    for g in (1, 2, 3):
        mine = [x for x in rows if x[0] == g]
        assert [got[x[1]] for x in mine] == [None, *[x[2][0] for x in mine[:-1]]]


def test_written_rows_are_not_written_again(spark, monkeypatch):
    """Only the split rows and one row per partition are written."""
    written = []
    monkeypatch.setattr(ordering, "materialize", lambda df: written.append(df.columns) or materialize(df))
    df = materialize(spark.range(60).selectExpr("id % 3 AS g", "id", "named_struct('n', id) AS v"))
    assert previous_in_group(df, ["g"], ["id"], "v", "prev", written=True).count() == 60
    assert written == [["g", "id", "v", "_pid"], ["_pid", "_begins", "_end"]]
