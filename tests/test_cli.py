"""The command-line runner finds every job and runs one."""

import pytest

from shopflow.cli import available_jobs, job_options, main
from shopflow.plans import refresh


def test_every_job_is_available():
    jobs = available_jobs()
    for name in ("funnel_summary", "rfm_segments", "build_order_fact", "run_full_refresh", "stream_event_ingest",
                 "write_event_layout", "session_duration_distribution"):
        assert name in jobs
    assert len(jobs) >= 58


def test_parameters_of_a_job_can_be_set(spark, sf0001, capsys):
    assert job_options(refresh.run_full_refresh, ["rate=18.75", "lookback_days=180"]) == {"rate": "18.75", "lookback_days": 180}
    question = "SELECT count(*) AS all_rows FROM fact_user_events WHERE 1 = 1"
    assert main(["answer_question", sf0001, "--show", "1", "--set", f"question={question}"]) == 0
    assert "all_rows" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["funnel_summary", sf0001, "--set", "rate=2"])


def test_runs_a_job(spark, sf0001, capsys):
    assert main(["funnel_summary", sf0001, "--show", "1"]) == 0
    assert "total_sessions" in capsys.readouterr().out
