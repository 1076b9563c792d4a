"""Physical plans stay on the JVM and never pair rows wholesale or gather a table in one task."""

import os
import re

import pytest

from ledgerlens.plans import feed_jobs, item_pages, period_pages

JOBS = [
    period_pages.period_item_costing, period_pages.period_report, period_pages.lot_allocation,
    period_pages.running_buy_quantity, period_pages.daily_item_report, period_pages.dashboard_series,
    period_pages.monthly_profit_history, period_pages.trader_daily_flows,
    item_pages.item_summary, item_pages.item_report, item_pages.item_trade_listing, item_pages.item_order_listing,
    item_pages.counterparty_totals, item_pages.ledger_quality_check, item_pages.catalog_misses,
    feed_jobs.feed_rejects, feed_jobs.parse_trade_rows, feed_jobs.row_violations, feed_jobs.feed_poll_health,
    feed_jobs.order_lifecycle, feed_jobs.trade_id_conflicts, feed_jobs.stale_active_orders,
    feed_jobs.duplicate_landings, feed_jobs.ingest_order_feed,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed without a partition list: ``Window [exprs], [order]``.

    A window ordered only by ``_pid`` runs over one row per shuffle partition
    (the offsets of a distributed rank), so its size is the partition count,
    not the data; it is allowed.
    """
    found = []
    for line in plan.splitlines():
        m = re.search(r"\bWindow (\[.*)$", line)
        if not m or re.search(r"\], \[_pid#\d+ ASC NULLS FIRST\]$", line.strip()):
            continue
        depth, groups = 0, 0
        for ch in m.group(1):
            if ch == "[":
                depth += 1
                groups += depth == 1
            elif ch == "]":
                depth -= 1
        if groups < 3:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cross_join_udf_or_global_window(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]
    assert not unpartitioned_windows(plan)


def test_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())
