"""Stored outputs: round trips, layouts, idempotent merges and the full refresh."""

import os
import re

import pytest
from pyspark.sql import functions as F

from shopflow.operators import kpis
from shopflow.plans import customers, refresh, warehouse
from shopflow.schemas import STAGES
from shopflow.session import output_path
from shopflow.sources.tables import read_events

from .conftest import assert_same_rows, compare_with_sql, data_root


def _same_multiset(a, b):
    assert_same_rows(a.collect(), b.select(*a.columns).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_round_trip_loses_nothing(spark, scale):
    base = os.path.join(data_root(), scale)
    _same_multiset(warehouse.read_event_csv(spark, base), read_events(spark, base))


def test_publish_replaces_and_keeps_text(spark, odd):
    first = warehouse.publish_event_fact(spark, odd)
    second = warehouse.publish_event_fact(spark, odd)
    src = read_events(spark, odd)
    assert second.count() == src.count()
    expected = src.drop("received_at").fillna({"cart_value_inr": 0})
    _same_multiset(second, expected.select(*second.columns))
    assert first.columns == second.columns


def _ids_in_files(spark, table):
    parquet = spark.read.parquet(output_path(spark, table)).select("user_id")
    export = spark.read.option("header", True).csv(output_path(spark, f"{table}_csv")).select("user_id")
    return {row.user_id for row in parquet.union(export).distinct().collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forgotten_users_leave_every_stored_file(spark, scale):
    base = os.path.join(data_root(), scale)
    customers.rfm_segments(spark, base, lookback_days=3650)  # also scores people who are to be forgotten
    source = read_events(spark, base)
    before = kpis.kpi_measures(source).collect()
    scored = spark.table(customers.RFM_TABLE).count()
    compare_with_sql(warehouse.forget_inactive_users(spark, base), warehouse.FORGET_INACTIVE_USERS_SQL, base)
    kept = spark.table(warehouse.EVENT_TABLE)
    gone = {row.user_id for row in source.select("user_id").exceptAll(kept.select("user_id")).distinct().collect()}
    assert gone and not gone & (_ids_in_files(spark, warehouse.EVENT_TABLE) | _ids_in_files(spark, customers.RFM_TABLE))
    assert 0 < spark.table(customers.RFM_TABLE).count() < scored
    assert_same_rows(kpis.kpi_measures(kept).collect(), before)
    rows = kept.collect()
    assert_same_rows(warehouse.forget_users(spark).collect(), rows)


def test_events_are_not_sorted_to_forget_users(spark, sf001):
    events = read_events(spark, sf001)
    forgotten = events.select("user_id").distinct()
    plan = warehouse.without_user_ids(events, forgotten)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_event_layout_lookups(spark, odd):
    stored = warehouse.write_event_layout(spark, odd)
    src = read_events(spark, odd)
    _same_multiset(stored, src)
    some = src.filter("session_id is not null and user_id is not null").orderBy("event_id").first()
    for kwargs, cond in [
        ({"event_type": some.event_type}, F.col("event_type") == some.event_type),
        ({"session_id": some.session_id}, F.col("session_id") == some.session_id),
        ({"user_id": some.user_id}, F.col("user_id") == some.user_id),
    ]:
        _same_multiset(warehouse.lookup_events(spark, **kwargs), src.filter(cond))
    junk = src.filter(F.length("event_type") > 40).select("event_type").first()
    if junk is not None:
        _same_multiset(
            warehouse.lookup_events(spark, event_type=junk.event_type), src.filter(F.col("event_type") == junk.event_type)
        )
    plan = stored.filter("event_type = 'Product View'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and re.search(r"PartitionFilters: \[[^]]*event_type_key#\d+", plan)
    folders = spark.table(warehouse.LAYOUT_TABLE).select(warehouse.TYPE_KEY).distinct().count()
    assert folders <= len(STAGES) + warehouse.OTHER_TYPE_FOLDERS < src.select("event_type").distinct().count()


def test_merge_inserts_only_new_ids_and_is_idempotent(spark, odd):
    out = warehouse.append_events_dedup(spark, odd)
    src = read_events(spark, odd)
    assert out.count() == src.select("event_id").distinct().count()
    assert out.groupBy("event_id").count().filter("count > 1").count() == 0
    before = out.count()
    late = src.filter(F.col("received_at") >= F.lit("2026-07-01").cast("timestamp_ntz"))
    warehouse.merge_new_events(late)
    assert spark.table(warehouse.STORE_TABLE).count() == before
    _same_multiset(spark.table(warehouse.STORE_TABLE), src.dropDuplicates(["event_id"]))


CUSTOMER_METRICS_SQL = """
WITH p AS (SELECT DISTINCT event_id, user_id, session_id, event_timestamp, cart_value_inr FROM user_events
           WHERE event_type = 'Payment Completed' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT user_id, min(event_timestamp), max(event_timestamp), count(DISTINCT session_id)::BIGINT,
       coalesce(sum(cart_value_inr), 0)::DOUBLE
FROM p GROUP BY user_id
"""


def test_customer_metrics_upsert_equals_whole_table(spark, odd):
    compare_with_sql(warehouse.customer_metrics_upsert(spark, odd), CUSTOMER_METRICS_SQL, odd)


def test_customer_metrics_batches_and_repeats(spark, sf001):
    events = read_events(spark, sf001)
    day = F.to_date("received_at")
    days = sorted(r[0] for r in events.select(day).distinct().collect())
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    warehouse.merge_payment_batch(events.filter(day < cut1), reset=True)
    warehouse.merge_payment_batch(events.filter((day >= cut1) & (day < cut2)))
    warehouse.merge_payment_batch(events.filter((day >= cut1) & (day < cut2)))
    warehouse.merge_payment_batch(events.filter(day >= cut2))
    warehouse.merge_payment_batch(events.filter(day == cut1))
    compare_with_sql(warehouse.customer_metrics(spark), CUSTOMER_METRICS_SQL, sf001)


def test_refresh_reads_compressed_exports(spark, sf0001):
    exported = refresh.refresh_from_csv_exports(spark, sf0001).collect()
    files = os.listdir(output_path(spark, "csv_exports/user_events.csv").removeprefix("file:"))
    assert exported and any(name.endswith(".csv.gz") for name in files) and not any(name.endswith(".csv") for name in files)
    refresh.run_full_refresh(spark, sf0001, "18.75", 180)
    assert_same_rows(exported, spark.table(customers.RFM_TABLE).collect())


def test_full_refresh_and_rerun(spark, sf001):
    first = refresh.run_full_refresh(spark, sf001).collect()
    second = refresh.run_full_refresh(spark, sf001).collect()
    assert first == second
    compare_with_sql(refresh.run_full_refresh(spark, sf001), refresh.RUN_FULL_REFRESH_SQL, sf001)
    assert refresh.refresh_funnel_summary(spark).count() == 1
    assert spark.table("fact_user_events").count() == spark.read.parquet(
        spark.conf.get("spark.sql.warehouse.dir") + "/shopflow/refresh_events"
    ).count()
    assert spark.table(customers.RFM_TABLE).count() == sum(r.customers for r in first) + spark.table(
        customers.RFM_TABLE
    ).filter("Customer_Segment is null").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_questions_are_answered_from_the_stored_tables(spark, scale):
    base = os.path.join(data_root(), scale)
    found = warehouse.answer_question(spark, base).collect()
    events = [r for r in spark.table("fact_user_events").distinct().collect() if r.event_timestamp]
    paid_at = {}
    for r in events:
        if r.event_type == "Payment Completed" and r.user_id is not None:
            paid_at[r.user_id] = max(r.event_timestamp, paid_at.get(r.user_id, r.event_timestamp))
    expected = []
    for c in spark.table("dim_customer_rfm").filter("Customer_Segment IN ('At Risk', 'Hibernating')").collect():
        later = [r for r in events if r.user_id == c.user_id and r.event_timestamp > paid_at[c.user_id]]
        if later:
            visits = len({r.session_id for r in later} - {None})
            expected.append((c.user_id, c.Customer_Segment, c.Monetary, visits, max(r.event_timestamp for r in later), max(r.cart_value_inr for r in later)))
    assert expected and sorted(map(tuple, found)) == sorted(expected)
