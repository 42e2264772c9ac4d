"""Conversion of payments and co-movement of currencies, on small made-up rates."""

from __future__ import annotations

import datetime as dt

from fxlens.operators.holdings import convert_payments, correlations

RATES = "date date, base string, currency string, rate double"


def day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


def test_payments_take_the_latest_rate_on_or_before_their_day(spark):
    rates = spark.createDataFrame([
        (day(3), "TWD", "USD", 0.5), (day(5), "TWD", "USD", 0.25), (day(6), "TWD", "USD", float("nan")), (day(7), "TWD", "USD", 0.0),
        (day(8), "TWD", "USD", float("inf")), (day(4), "EUR", "USD", 9.0), (day(9), "TWD", "JPY", 4.0)], RATES)
    payments = [(1, "USD", day(2), 1.0, "x"), (2, "USD", day(3), 1.0, "x"), (3, "USD", day(4), 1.0, None), (4, "USD", day(8), 1.0, "x"),
                (4, "USD", day(8), 1.0, "x"), (5, "USD", None, 1.0, "x"), (6, None, day(8), 1.0, "x"), (7, "JPY", day(8), 1.0, "x"), (8, "JPY", day(30), None, "x")]
    table = spark.createDataFrame(payments, "id int, currency string, day date, amount double, rate string")
    got = convert_payments(table, rates, "TWD")
    assert got.columns == ["id", "currency", "day", "amount", "rate_date", "rate", "amount_twd"]
    nothing = (None, None, None)
    assert sorted((r["id"], *r[4:]) for r in got.collect()) == [
        (1, *nothing), (2, day(3), 0.5, 2.0), (3, day(3), 0.5, 2.0), (4, day(5), 0.25, 4.0), (4, day(5), 0.25, 4.0),
        (5, *nothing), (6, *nothing), (7, *nothing), (8, day(9), 4.0, None)]
    assert {r["amount_twd"] for r in convert_payments(table, rates.where("false"), "TWD").collect()} == {None}


def test_correlations_need_consecutive_days_and_changes_that_differ(spark):
    series = {"AAA": {1: 1.0, 2: 2.0, 3: 3.0, 4: 9.0}, "BBB": {1: 2.0, 2: 4.0, 3: 6.0, 4: 18.0}, "CCC": {1: 1.0, 2: 2.0, 3: 4.0, 4: 8.0},
              "DDD": {1: 1.0, 2: 5.0, 4: 1.0}, "eee": {1: 9.0, 2: 1.0, 3: 3.0, 4: 1.0}}
    rows = [(day(d), "TWD", c, r) for c, rates in series.items() for d, r in rates.items()]
    got = {(r["currency_a"], r["currency_b"]): (r["n_days"], r["correlation"]) for r in correlations(spark.createDataFrame(rows, RATES)).collect()}
    assert set(got) == {("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "CCC"), ("AAA", "eee"), ("BBB", "eee"), ("CCC", "eee")}
    assert got["AAA", "BBB"][0] == 3 and abs(got["AAA", "BBB"][1] - 1) < 1e-12
    assert got["AAA", "CCC"] == (3, None) == got["CCC", "eee"]
    assert got["AAA", "eee"][1] == got["BBB", "eee"][1] < 0
