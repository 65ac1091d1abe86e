"""Filters that reach the scan, and stored outputs that lose or keep nothing they should not."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shopflow.functions.stages import is_stage
from shopflow.plans import customers, refresh
from shopflow.session import output_path
from shopflow.sources.tables import read_events, read_table


def test_payment_filter_reaches_the_scan(spark, sf0001):
    paid = read_events(spark, sf0001, ["event_id", "event_type"]).filter(is_stage("event_type", "Payment Completed"))
    assert "EqualTo(event_type,Payment Completed)" in paid._jdf.queryExecution().toString()


def test_full_history_run_replaces_months_it_no_longer_has(spark, sf0001):
    history = customers.rfm_snapshot_history(spark, sf0001)
    months = history.select("snapshot_month").distinct().count()
    stale = history.limit(1).withColumn("snapshot_month", F.lit(dt.date(1999, 1, 31)))
    stale.write.mode("append").partitionBy("snapshot_month").parquet(output_path(spark, "rfm_snapshot_history"))
    assert customers.rfm_snapshot_history(spark, sf0001).select("snapshot_month").distinct().count() == months


def test_funnel_by_source_adds_up_to_the_refresh(spark, sf0001):
    backfilled, observed = refresh.refresh_funnel_by_source(spark, sf0001).orderBy("source").collect()
    refresh.run_full_refresh(spark, sf0001)
    whole = refresh.refresh_funnel_summary(spark).first()
    assert (backfilled.source, observed.source) == ("backfilled", "observed")
    assert observed.payment_sessions == 0 and backfilled.lost_cart_gmv_inr == 0
    for column in set(whole.asDict()) - {"session_conversion_rate_pct"}:
        assert backfilled[column] + observed[column] == whole[column]
