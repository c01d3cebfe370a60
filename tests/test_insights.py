"""Reports on rows made up for the tests."""

from decimal import Decimal
from orderlake.plans.refresh import replay_report
from orderlake.schemas import CUSTOMERS, ORDER_PAYMENTS


def _rows(spark, table, rows):
    names = table.wire_schema().fieldNames()
    return spark.createDataFrame([{**dict.fromkeys(names), **row} for row in rows], table.wire_schema())


def test_replay_report_tells_when_staging_changes(spark):
    once = [{"customer_id": "a", "customer_city": "x", "_offset": 1}]
    other = [*once, {"customer_id": "a", "customer_city": "y", "_offset": 2}]
    report = lambda again: tuple(replay_report({"customers": _rows(spark, CUSTOMERS, once)}, {"customers": _rows(spark, CUSTOMERS, again)}).first())
    assert report(once * 2) == ("stg_customers", 1, 1, True)
    assert report(other) == ("stg_customers", 1, 1, False)
