"""Order jobs against their DuckDB statements, on regular and odd exports."""

import os

import pytest

from shopflow.plans import orders as o

from .conftest import compare_with_sql, data_root

CASES = [
    (o.build_order_fact, o.BUILD_ORDER_FACT_SQL),
    (o.convert_order_currency, o.CONVERT_ORDER_CURRENCY_SQL),
    (o.backfill_order_sessions, o.BACKFILL_ORDER_SESSIONS_SQL),
    (o.order_fact_rejects, o.ORDER_FACT_REJECTS_SQL),
    (o.order_daily_totals, o.ORDER_DAILY_TOTALS_SQL),
    (o.order_time_span, o.ORDER_TIME_SPAN_SQL),
    (o.repeat_buyer_share, o.REPEAT_BUYER_SHARE_SQL),
    (o.spend_quantile_score, o.SPEND_QUANTILE_SCORE_SQL),
    (o.order_payment_reconciliation, o.ORDER_PAYMENT_RECONCILIATION_SQL),
    (o.purchase_retention_cohorts, o.PURCHASE_RETENTION_COHORTS_SQL),
    (o.second_order_timing, o.SECOND_ORDER_TIMING_SQL),
    (o.dataset_counts, o.DATASET_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    base = os.path.join(data_root(), scale)
    compare_with_sql(job(spark, base), sql, base)
