"""Stretches of customer states, and sales placed by them, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal
from orderlake.plans.history import customer_history, sales_by_state_at_purchase
from orderlake.schemas import CUSTOMERS


def _day(n):
    return dt.date(2018, 1, n)


def _landed(spark, rows):
    """Rows of (customer, state, day of updated_at or None, offset, load day)."""
    time = lambda n: n and f"2018-01-{n:02}T00:00:00.000000Z"
    full = [(c, f"person {c}", "01000", "city", s, time(1), time(u), o, _day(d)) for c, s, u, o, d in rows]
    return spark.createDataFrame(full, CUSTOMERS.wire_schema())


ROWS = [
    ("back", "SP", 1, 1, 1), ("back", "RJ", 3, 2, 3), ("back", "SP", 5, 3, 5), ("back", "SP", 5, 3, 6),  # returns, then is delivered again
    ("late", "SP", 9, 4, 1), ("late", "MG", 2, 5, 4),  # an old row that comes late never wins
    ("open", "SP", None, 6, 2), ("open", "BA", 8, 7, 3), ("open", None, None, 8, 4),  # no update time ranks first
    ("same day", "SP", 1, 9, 2), ("same day", "RJ", 2, 10, 2),
]


def test_stretches(spark):
    found = customer_history(_landed(spark, ROWS)).select("customer_id", "customer_state", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("back", "SP", _day(1), _day(3), False), ("back", "RJ", _day(3), _day(5), False), ("back", "SP", _day(5), None, True),
        ("late", "SP", _day(1), None, True),
        ("open", "SP", _day(2), _day(4), False), ("open", None, _day(4), None, True),
        ("same day", "RJ", _day(2), None, True),
    ], key=str)


def test_each_sale_takes_one_state(spark):
    sales = [("back", 2, 1), ("back", 3, 2), ("back", 4, 4), ("back", 9, 8), ("open", 1, 16), ("open", None, 32), ("nobody", 5, 64), (None, 5, None), (None, None, 128)]
    table = spark.createDataFrame([(c, d and _day(d), p and Decimal(p)) for c, d, p in sales], "customer_id string, order_purchase_date date, price decimal(10,2)")
    found = sales_by_state_at_purchase(table, customer_history(_landed(spark, ROWS)))
    # "open" first lived in SP and now has no state, so its first sale has moved
    assert {tuple(row) for row in found.collect()} == {("SP", 3, 25, 16), ("RJ", 2, 6, 6), (None, 4, 224, 0)}
