"""Customer scoring jobs against their DuckDB statements."""

import os

import pytest

from shopflow.plans import customers as c

from .conftest import compare_with_sql, data_root

CASES = [
    (c.build_customer_dimension, c.BUILD_CUSTOMER_DIMENSION_SQL),
    (c.rfm_segments, c.RFM_SEGMENTS_SQL),
    (c.rfm_segment_counts, c.RFM_SEGMENT_COUNTS_SQL),
    (c.rfm_score_grid, c.RFM_SCORE_GRID_SQL),
    (c.segment_value_summary, c.SEGMENT_VALUE_SUMMARY_SQL),
    (c.rfm_from_order_fact, c.RFM_FROM_ORDER_FACT_SQL),
    (c.rfm_segment_migration, c.RFM_SEGMENT_MIGRATION_SQL),
    (c.rfm_repurchase_backtest, c.RFM_REPURCHASE_BACKTEST_SQL),
    (c.kpi_panel_by_segment, c.KPI_PANEL_BY_SEGMENT_SQL),
    (c.payment_mix_by_segment, c.PAYMENT_MIX_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    base = os.path.join(data_root(), scale)
    compare_with_sql(job(spark, base), sql, base)
