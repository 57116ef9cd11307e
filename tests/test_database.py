"""Predicates the database readers send: one disjoint, half-open UTC range per session or day."""

import datetime as dt

from booklake.sources import database as DB


def test_session_predicates_are_half_open_days():
    preds = DB.session_predicates([("WDOJ25", "2025-02-03"), ("O'X1", dt.date(2025, 3, 31))])
    assert preds[0] == "symbol = 'WDOJ25' AND ts >= '2025-02-03 00:00:00.000000+00' AND ts < '2025-02-04 00:00:00.000000+00'"
    assert preds[1].startswith("symbol = 'O''X1' AND ts >= '2025-03-31 00:00:00.000000+00'")


def test_day_range_defaults_to_a_day():
    lo, hi = DB.day_range("2025-02-03")
    assert hi - lo == dt.timedelta(days=1)
    lo, hi = DB.day_range("2025-02-03T06:00:00", "2025-02-05")
    assert (lo.hour, hi.day) == (6, 5)
