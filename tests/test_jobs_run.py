"""Every job runs to completion on the small data set with nulls, repeats and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from ordercast.plans import forecast_jobs, quality_jobs, warehouse_jobs
from tests.conftest import data_dir

# Helpers that take (spark, folder) but are building blocks rather than jobs.
HELPERS = {"warehouse", "weekly_demand", "filled_series", "feed_category_series", "product_series"}


def _jobs():
    found = {}
    for module in (warehouse_jobs, quality_jobs, forecast_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in HELPERS and params[:2] == ["spark", "root"]):
                found[name] = fn
    return found


JOBS = _jobs()


def test_every_area_has_jobs():
    assert len(JOBS) >= 80


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_rows(spark, name):
    df = JOBS[name](spark, data_dir("odd"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
