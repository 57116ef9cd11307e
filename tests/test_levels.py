"""Level books of hand-made rows: unsorted prices, holes, NULL prices, empty sides, truncation."""

import random
from itertools import groupby

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from booklake.operators import levelruns
from booklake.operators.levels import levels_expr
from booklake.sources.schemas import ORDER

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("orders", T.ArrayType(ORDER))])


def _levels(spark, rows, max_levels=100):
    df = spark.createDataFrame(rows, SCHEMA).select("k", levels_expr("orders", max_levels).alias("levels"))
    return {r["k"]: [tuple(x) for x in r["levels"]] for r in df.collect()}


def test_runs_holes_and_null_prices(spark):
    rows = [
        (1, [(10.0, 1, 1, 1), (9.0, 2, 2, 2), (10.0, 3, 3, 3)]),
        (2, [(10.0, 1, 1, 1), None, None, (10.0, 4, 5, 6)]),
        (3, [(None, 7, 1, 1), (None, 8, 2, 2), (5.0, 1, 3, 3), (5.0, None, 4, 4)]),
        (4, []),
        (5, [(6.0, None, 1, 1), (6.0, None, 2, 2), (None, None, 3, 3)]),
    ]
    got = _levels(spark, rows)
    assert got[1] == [(10.0, 1, 1, 2), (9.0, 2, 2, 1), (10.0, 3, 3, 2)]
    assert got[2] == [(10.0, 1, 1, 2), (0.0, 0, 0, 0), (10.0, 4, 5, 2)]
    assert got[3] == [(None, 7, 1, 1), (None, 8, 2, 1), (5.0, 1, 3, 2)]
    assert got[4] == []
    assert got[5] == [(6.0, None, 1, 2), (None, None, 3, 1)]


def test_truncation_counts_levels_not_slots(spark):
    orders = []
    for p in range(150):
        orders += [(1000.0 - p, 1, 1, p), (1000.0 - p, 2, 1, p)]
    got = _levels(spark, [(1, orders)], max_levels=100)[1]
    assert len(got) == 100
    assert got[0] == (1000.0, 3, 1, 2) and got[-1] == (901.0, 3, 1, 2)
    assert sum(q for _, q, _, _ in _levels(spark, [(1, orders)], max_levels=1000)[1]) == 450


def _walk(orders, most):
    if orders is None:
        return None
    runs, at = [], 0
    for _, run in groupby(enumerate(orders), lambda x: "hole" if x[1] is None else x if x[1][0] is None else x[1][0]):
        run = [o for _, o in run]
        if run[0] is None:
            runs.append((0.0, 0, 0, 0))
            continue
        price, known = run[0][0], [o[1] for o in run if o[1] is not None]
        slots = 1 if price is None else sum(o is not None and o[0] == price for o in orders)
        runs.append((price, sum(known) if known else None, run[0][2], slots))
    return runs[:most]


def test_levels_of_random_rows_match_walk(spark):
    rnd = random.Random(5)
    order = lambda: rnd.choice([None, (rnd.choice([None, 9.0, 9.5, 10.0]), rnd.choice([None, 1, 2]), rnd.choice([None, 3, 4]), 7)])
    falling = lambda n: [(20.0 - k // 2, k, k, k) for k in range(n)]
    rows = [(k, rnd.choice([None, [], falling(k % 9), [order() for _ in range(k % 13)]])) for k in range(400)]
    for most in (1, 3, 100):
        got = spark.createDataFrame(rows, SCHEMA).select("k", levels_expr("orders", most).alias("levels")).collect()
        assert {r["k"]: r["levels"] and [tuple(x) for x in r["levels"]] for r in got} == {k: _walk(o, most) for k, o in rows}


def test_the_best_level_is_found_without_sorting(monkeypatch):
    def sort(_):
        raise AssertionError("prices were sorted")

    monkeypatch.setattr(levelruns.np, "lexsort", sort)
    orders = [[(9.0, 1, 1, 1), (9.5, 2, 1, 2), (9.0, 4, 1, 3)], [None, (8.0, 1, 1, 1)], [], [(None, 5, 2, 1), (7.0, 1, 1, 1)]]
    slots = pa.array([[o and dict(zip(ORDER.names, o)) for o in row] for row in orders], to_arrow_type(T.ArrayType(ORDER)))
    found = [[tuple(level.values()) for level in row] for row in levelruns.levels_of(slots, 1).to_pylist()]
    assert found == [[(9.0, 1, 1, 2)], [(0.0, 0, 0, 0)], [], [(None, 5, 2, 1)]]
