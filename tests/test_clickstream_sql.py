"""Every clickstream job against its DuckDB statement, on regular and odd exports."""

import os

import pytest

from shopflow.plans import clickstream as c

from .conftest import compare_with_sql, data_root

CASES = [
    (c.sessionize_events, c.SESSIONIZE_EVENTS_SQL),
    (c.next_event, c.NEXT_EVENT_SQL),
    (c.stage_transition_matrix, c.STAGE_TRANSITION_MATRIX_SQL),
    (c.naive_abandonment_audit, c.NAIVE_ABANDONMENT_AUDIT_SQL),
    (c.browse_loop_share, c.BROWSE_LOOP_SHARE_SQL),
    (c.furthest_stage_distribution, c.FURTHEST_STAGE_DISTRIBUTION_SQL),
    (c.session_abandonment_rate, c.SESSION_ABANDONMENT_RATE_SQL),
    (c.abandoned_cart_sessions, c.ABANDONED_CART_SESSIONS_SQL),
    (c.abandoned_cart_recovery, c.ABANDONED_CART_RECOVERY_SQL),
    (c.lost_gmv_by_furthest_stage, c.LOST_GMV_BY_FURTHEST_STAGE_SQL),
    (c.kpi_headline, c.KPI_HEADLINE_SQL),
    (c.kpi_panel_by_day, c.KPI_PANEL_BY_DAY_SQL),
    (c.sequence_events, c.SEQUENCE_EVENTS_SQL),
    (c.user_event_history, c.USER_EVENT_HISTORY_SQL),
    (c.event_contract_check, c.EVENT_CONTRACT_CHECK_SQL),
    (c.funnel_report_history, c.FUNNEL_REPORT_HISTORY_SQL),
    (c.funnel_drop_alerts, c.FUNNEL_DROP_ALERTS_SQL),
    (c.session_path_report, c.SESSION_PATH_REPORT_SQL),
    (c.late_event_report, c.LATE_EVENT_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    base = os.path.join(data_root(), scale)
    compare_with_sql(job(spark, base), sql, base)
