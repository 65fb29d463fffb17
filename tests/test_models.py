"""Learned models: errors on made-up estimates, and the pass mark on held-out jobs."""

from __future__ import annotations

import pytest

from jobstar.plans import jobs
from jobstar.plans.models import salary_model_accuracy


def test_accuracy_by_hand(spark):
    rows = [("data", "PLN", "b2b", 100.0, 1.0, True, False), ("data", "PLN", "b2b", 300.0, 1.0, True, False),
            ("data", "PLN", "b2b", 100.0, 110.0, True, True), ("data", "PLN", "b2b", 200.0, 260.0, True, True),
            (None, "EUR", None, 50.0, 50.0, True, True), ("data", "PLN", "b2b", None, 9.0, False, True)]
    estimates = spark.createDataFrame(rows, "category_name string, currency string, salary_type string, published_from double, "
                                            "predicted_from double, published boolean, holdout boolean")
    got = {row.category_name: tuple(row)[1:] for row in salary_model_accuracy(estimates).collect()}
    assert got == {"data": (2, pytest.approx(0.2), pytest.approx(0.5)), None: (1, 0.0, None)}


def test_salary_model_beats_the_median(spark, data_dir):
    rows = jobs.salary_model_accuracy(spark, f"{data_dir}/sf0.01").collect()
    large = [row for row in rows if row.jobs >= 100]
    assert large and all(row.median_error <= 0.75 * row.baseline_error for row in large), rows
