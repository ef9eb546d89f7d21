"""Tests for the persisted output of batch jobs, including reruns and interrupted runs."""

import re
from datetime import date, datetime

import pytest

import loantrail
from loantrail.catalogue import HORIZONS
from loantrail.plans.recovery import refused_requests_table
from tests.support import (
    ROOT,
    make_loan,
    month,
    collect_sorted_rows,
)

HORIZON_STEPS = [f"FEATURES_{horizon}M" for horizon in HORIZONS]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def test_run_requests_are_applied_in_order(spark, book, store):
    root_dates = [
        month(-2),
        month(-3),
        None,
        month(0),
        month(-1),
        date(2024, 1, 5),
        month(0),
        month(9),
    ]
    data_dir = book(
        loan_snapshots=[
            make_loan(offset, average=2 ** (offset + 5)) for offset in range(-4, 2)
        ],
        run_requests=[
            {
                "request_id": request_id,
                "requested_at": datetime(2024, 3, 1),
                "root_date": root_date,
            }
            for request_id, root_date in enumerate(root_dates)
        ],
    )
    result_df = loantrail.run_requested_months(spark, data_dir, store.path)
    assert collect_sorted_rows(result_df, "snapshot_date", "request_id", "d149") == [
        (month(-3), 1, None),
        (month(-2), 0, None),
        (month(-1), 4, 2.0),
        (month(0), 6, 2.0),
    ]
    assert store.monthly.slices() == {month(offset) for offset in range(-3, 1)}
    rejected_requests = collect_sorted_rows(
        refused_requests_table(store).read(), "request_id", "reason"
    )
    assert rejected_requests == [(2, "no_root"), (5, "not_month_end")]


# Synthetic extract line that is deliberately malformed.
TRUNCATED_LINE = "cut|short"


def make_extract_lines(file_name, *lines):
    return [
        {
            "line_id": line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def test_resumes_after_second_interruption_of_same_root_date(spark, book, store):
    begin_entry = {
        "logged_at": datetime(2024, 3, 1),
        "job_name": "LOAN_FEATURES",
        "root_date": ROOT,
    }
    begin_entry |= {"step_name": "MONTHLY", "step_mark": "BEGIN"}
    for interruption_count in (1, 2):
        run_log = [
            {"log_id": log_id, **begin_entry} for log_id in range(interruption_count)
        ]
        data_dir = book(
            loan_snapshots=[make_loan(0, average=interruption_count)], run_log=run_log
        )
        assert (
            loantrail.resume_interrupted_runs(spark, data_dir, store.path).count() == 4
        )
        assert collect_sorted_rows(store.monthly.read(), "d154") == [
            (interruption_count,)
        ]
