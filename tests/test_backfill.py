"""Test backfill progress tracking, retries and restarts."""

from __future__ import annotations

from datetime import date

import pytest

from stratalake.plans.warehouse.backfill import progress_table, run_backfill
from stratalake.plans.warehouse.drills import simulate_crash_and_resume

RUN_DATES = [date(2024, 1, day) for day in (1, 2, 3)]


def make_mock_stages(calls: list, failures: int = 0) -> dict:
    """Return mock stages that record their calls; the facts stage fails the first ``failures`` times."""

    def load_dimensions(run_dates):
        calls.append(("dimensions", [run_date.day for run_date in run_dates]))

    def load_facts(run_dates):
        calls.append(("facts", [run_date.day for run_date in run_dates]))
        if sum(name == "facts" for name, _ in calls) <= failures:
            raise OSError("storage is away")

    return {"dimensions": load_dimensions, "facts": load_facts}


def test_retries_failed_stage_once(lake):
    calls = []
    run_backfill(
        progress_table(lake, "job"), make_mock_stages(calls, failures=1), [RUN_DATES]
    )
    assert calls == [
        ("dimensions", [1, 2, 3]),
        ("facts", [1, 2, 3]),
        ("facts", [1, 2, 3]),
    ]


def test_restart_after_two_failures_skips_completed_stages(lake):
    progress, calls = progress_table(lake, "job"), []
    with pytest.raises(OSError, match="storage is away"):
        run_backfill(
            progress, make_mock_stages([], failures=2), [RUN_DATES[:2], RUN_DATES[2:]]
        )
    for _ in range(2):
        run_backfill(progress, make_mock_stages(calls), [RUN_DATES[:2], RUN_DATES[2:]])
    assert calls == [("facts", [1, 2]), ("dimensions", [3]), ("facts", [3])]


def test_simulated_crash_occurs_between_stages_of_middle_run(lake):
    calls = []
    stages = make_mock_stages(calls)
    simulate_crash_and_resume(
        progress_table(lake, "job"),
        stages,
        RUN_DATES,
        lambda _: calls.append(("stop", [])),
    )
    assert calls == [
        ("dimensions", [1]),
        ("facts", [1]),
        ("dimensions", [2]),
        ("stop", []),
        ("dimensions", [3]),
        ("facts", [2, 3]),
    ]


def test_late_arriving_run_reloads_subsequent_runs(lake):
    progress, calls = progress_table(lake, "job"), []
    run_backfill(progress, make_mock_stages([]), [RUN_DATES[::2]])
    run_backfill(progress, make_mock_stages(calls), [RUN_DATES])
    assert calls == [("dimensions", [2, 3]), ("facts", [2, 3])]
