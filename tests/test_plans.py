"""Plan shape: filters reach the scan, no window gathers everything in one partition, Python only in the fold."""

import datetime as dt
import os

import pytest

from booklake.operators.quality import with_checks
from booklake.operators.replay import build_order_book
from booklake.plans import jobs, loads
from booklake.sources.tables import Sources


def _plan(df) -> str:
    """The formatted physical plan, as ``explain('formatted')`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_slice_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.time_slice(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(symbol,WDOJ25)" in plan
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_replay_runs_python_only_in_the_fold_and_never_in_one_partition(spark, data_dir):
    s = Sources(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(build_order_book(s.incrementals, s.snapshots))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_trade_classification_has_no_single_partition_stage(spark, data_dir):
    plan = _plan(jobs.aggregated_trades(spark, os.path.join(data_dir, "sf0.01")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_chosen_sessions_are_filtered_at_the_scan(spark, data_dir):
    market = jobs.Market(spark, os.path.join(data_dir, "sf0.01"), symbols=["WDOJ25"], start="2025-03-03", end="2025-03-07")
    for table in (market.incrementals, market.snapshots, market.trades):
        plan = _plan(table)
        assert "EqualTo(symbol,WDOJ25)" in plan or "In(symbol, [WDOJ25])" in plan
        assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


@pytest.mark.parametrize("job", [jobs.check_book_holes, jobs.check_price_order, jobs.project_depth])
def test_levels_are_found_where_the_books_are_made(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "MapInArrow" in plan
    assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("n", [1, 10])
def test_only_the_levels_in_use_leave_the_replay(spark, data_dir, n):
    levels = jobs.Market(spark, os.path.join(data_dir, "sf0.01")).top_levels(n)
    assert "ArrowEvalPython" not in _plan(levels)
    assert levels.selectExpr("max(size(levels))").first()[0] == n


def test_trades_meet_stored_quotes(spark, data_dir):
    # _msg_end marks the work on quotes, which each pass over the trades would repeat.
    assert "_msg_end" not in _plan(jobs.trades_asof_quotes(spark, os.path.join(data_dir, "sf0.01")))


def test_moments_meet_the_history_as_it_is_dealt_for_the_replay(spark, data_dir, scratch):
    s = Sources(spark, os.path.join(data_dir, "sf0.01"))
    loads.store_book_history(spark, s.incrementals, s.snapshots, scratch)
    moments = s.dropcopy_trades.selectExpr("symbol", "timestamp AS at")
    assert "REPARTITION_BY_NUM" not in _plan(loads.stored_books_at(spark, scratch, moments))


def test_row_checks_skip_missing_prices_and_stop_at_the_first_empty_level(spark):
    rows = [
        ("bid", [5.0, None, 6.0, 0.0, 3.0], True, True),
        ("ask", [5.0, None, 6.0, 0.0], False, False),
        ("ask", [6.0, 5.0], True, False),
        ("bid", [6.0, 0.0, 7.0, 8.0], False, True),
        ("bid", [0.0, None], False, False),
        ("bid", [], False, False),
    ]
    books = [("X", dt.date(2025, 3, 3), side, i, [(price,) for price in prices]) for i, (side, prices, *_) in enumerate(rows)]
    schema = "symbol string, trade_date date, book_side string, inc_code bigint, levels array<struct<price: double>>"
    found = with_checks(spark.createDataFrame(books, schema)).orderBy("inc_code").collect()
    assert [(r.out_of_order, r.holed) for r in found] == [(wrong, holed) for *_, wrong, holed in rows]
    assert [[level.price for level in r.levels] for r in found] == [prices[:1] for _, prices, *_ in rows]
