"""Test schedule adherence reporting for runs and waits."""

from datetime import date, datetime, timedelta

from runtally.plans.runs.schedules import schedule_adherence
from tests.support import sorted_rows, write_tables

MONDAY = datetime(2025, 3, 3)
DAY = date(2025, 3, 3)


def at(hour):
    return MONDAY + timedelta(hours=hour)


def test_adherence_handles_overlapping_periods_retries_and_tasks_without_runs(
    spark, tmp_path
):
    schedules = [
        {"task_id": 1, "first_slot": at(-24_000), "every_minutes": 360},
        {"task_id": 1, "first_slot": at(9), "every_minutes": 180, "ends_at": at(15)},
        {"task_id": 2, "first_slot": at(1), "every_minutes": 720},
        {"task_id": 3, "first_slot": at(0), "every_minutes": 0},
        {"task_id": 4, "first_slot": at(5), "every_minutes": 60, "ends_at": at(4)},
        {"task_id": 5, "first_slot": at(0), "every_minutes": 1},
    ]
    source = write_tables(
        tmp_path,
        task_schedules=schedules * 2,
        task_runs=[
            {"task_id": 1, "scheduled_for": at(hour)} for hour in (-6, 0, 0, 12, 15, 24)
        ],
        waits=[
            {"task_id": 2, "scheduled_for": at(1)},
            {"task_id": 3, "scheduled_for": at(0)},
        ],
    )
    assert sorted_rows(schedule_adherence(spark, source, start=MONDAY, end=at(24))) == [
        (1, DAY, 5, 3, 1, at(6), at(18)),
        (2, DAY, 2, 1, 0, at(13), at(13)),
        (3, DAY, 0, 0, 1, None, None),
        (5, DAY, 1440, 1440, 0, at(0), at(24) - timedelta(minutes=1)),
    ]
