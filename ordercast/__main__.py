"""Run one job from the command line: ``python -m ordercast JOB DATA_FOLDER [ROWS]``.

JOB is a function of ``ordercast.plans.warehouse_jobs``, ``quality_jobs`` or
``forecast_jobs`` (for example ``shipping_mode_performance``); its result is
shown, ROWS rows at most (default 20).
"""

from __future__ import annotations

import sys

from ordercast.plans import forecast_jobs, quality_jobs, warehouse_jobs
from ordercast.session import build_session

MODULES = (warehouse_jobs, quality_jobs, forecast_jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str]) -> None:
    if len(argv) < 2:
        raise SystemExit(__doc__)
    job = find_job(argv[0])
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = build_session()
    job(spark, argv[1]).show(rows, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
