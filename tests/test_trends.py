"""Reports on the course of time, over made-up listings."""

from __future__ import annotations

import datetime as dt

import pytest

from jobstar.plans.reports import salary_index, time_to_fill

LISTING = "job_id string, category string, seniority string, salary_type string, salary_currency string, salary_from double, scraped_at timestamp_ntz, pos long"


def listings(spark, rows):
    """Rows as (job, category, currency, salary, month, day, pos)."""
    return spark.createDataFrame([(job, category, "Mid", "b2b", currency, salary, dt.datetime(2024, month, day, 6), pos)
                                  for job, category, currency, salary, month, day, pos in rows], LISTING)


def test_time_to_fill(spark):
    days = {"old": (1, 9), "a": (2, 4), "b": (2, 4), "c": (2, 7), "open": (3, 10), "late": (10, 10), "d": (3, 8)}
    rows = [(job, "data", "PLN", 1.0, 1, day, 0) for job, ends in days.items() for day in ends]
    # The last listing names the category, of equal times the lowest position; a null id is no job.
    rows += [("e", "data", "PLN", 1.0, 1, 2, 0), ("e", None, "PLN", 1.0, 1, 5, 1), ("e", "data", "PLN", 1.0, 1, 5, 2), (None, "data", "PLN", 1.0, 1, 5, 0)]
    got = sorted(map(tuple, time_to_fill(listings(spark, rows)).collect()), key=str)
    # In "data", days listed: a 2, b 2, c 5, d 5, open 7 or more, late 0 or more.
    assert got == [("data", 2, 5, 2, pytest.approx(3 / 5)), ("data", 5, 3, 2, pytest.approx(1 / 5)), (None, 3, 1, 1, 0.0)]
    assert time_to_fill(listings(spark, rows).limit(0)).count() == 0


def test_salary_index(spark):
    rows = [
        ("a", "data", "PLN", 100.0, 1, 5, 0), ("b", "data", "PLN", 300.0, 1, 5, 1), ("c", "ops", "PLN", 50.0, 1, 5, 2),
        # The month's last listing counts; "a" was listed twice.
        ("a", "data", "PLN", 999.0, 2, 1, 0), ("a", "data", "PLN", 220.0, 2, 9, 0), ("c", "ops", "PLN", 100.0, 2, 9, 1), ("n", "new", "PLN", 9000.0, 2, 9, 2),
        # No jobs in March. In April only "new" can be compared; "ops" pays nothing and does not count.
        ("n", "new", "PLN", 4500.0, 4, 1, 0), ("c", "ops", "PLN", 0.0, 4, 1, 1), ("z", "other", "PLN", 7.0, 4, 1, 2),
        ("x", None, None, 10.0, 1, 5, 3), ("x", None, None, 20.0, 2, 9, 3), (None, "data", "PLN", 1.0, 1, 5, 4)]
    got = {(r.salary_currency, r.month.month): (r.jobs, r.pay_index) for r in salary_index(listings(spark, rows)).collect()}
    february = 100 * (1.1 ** 2 * 2) ** (1 / 3)
    assert {key: jobs for key, (jobs, _) in got.items()} == {("PLN", 1): 3, ("PLN", 2): 3, ("PLN", 4): 2, (None, 1): 1, (None, 2): 1}
    assert {key: index for key, (_, index) in got.items()} == pytest.approx(
        {("PLN", 1): 100, ("PLN", 2): february, ("PLN", 4): february / 2, (None, 1): 100, (None, 2): 200})
    more = {(r.salary_currency, r.month.month): r.pay_index for r in salary_index(listings(spark, [(*r[:3], r[3] * 7, *r[4:]) for r in rows])).collect()}
    assert more == pytest.approx({key: index for key, (_, index) in got.items()})
