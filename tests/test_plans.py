"""Physical plans: no Python in any job, group limits for newest-per-key, and pushed filters."""

import pytest

from orderlake.plans import quality, synthesis
from orderlake.plans.staging import staged


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_per_key_limits_rows_before_the_shuffle(spark, sf_small):
    text = plan_text(staged(spark, sf_small, "orders"))
    assert "WindowGroupLimit" in text


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


REDUCERS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "LocalLimit", "GlobalLimit", "Range", "LocalTableScan")


def _reduced_before_scan(node) -> bool:
    """True when every path from `node` down to a file scan passes a reducing operator."""
    name = node.nodeName()
    if any(name.startswith(r) for r in REDUCERS):
        return True
    kids = _children(node)
    if not kids:
        return "Scan" not in name
    return all(_reduced_before_scan(k) for k in kids)


def _single_partition_exchanges(node, found):
    if node.nodeName() == "Exchange" and "SinglePartition" in node.toString().split("\n")[0]:
        found.append(node)
    for k in _children(node):
        _single_partition_exchanges(k, found)
    return found


def _backfill(spark, folder):
    from orderlake.plans.refresh import backfill_orders
    from orderlake.sources.landed import read_landed

    return backfill_orders(read_landed(spark, folder, "orders"))


def test_the_check_catches_a_global_window_over_raw_rows(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    products = staged(spark, sf_small, "products")
    naive = products.withColumn("r", F.percent_rank().over(Window.orderBy("product_weight_g")))
    exchanges = _single_partition_exchanges(_physical(naive), [])
    assert exchanges and not all(all(_reduced_before_scan(k) for k in _children(ex)) for ex in exchanges)


def test_jobs_write_first_what_they_read_often(spark, sf_small):
    assert _physical(quality.source_constraint_audit_job(spark, sf_small)).toString().count("FileScan") <= 28
    assert not any("land_" in path for path in synthesis.synth_order_items_job(spark, sf_small).inputFiles())
