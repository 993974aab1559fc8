"""Every job that has result SQL returns exactly the rows that SQL states.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
sorted multisets with column names and order checked.
"""

from __future__ import annotations

import importlib
import inspect
import warnings

import pytest

PLAN_MODULES = [
    "bids",
    "classification",
    "harvest",
    "hierarchy",
    "identifiers",
    "indexing",
    "omop",
    "omop_series",
    "profiling",
    "quality",
    "streams",
]


def _with_digests(job):
    """The job with digests as subject labels, as its SQL has them."""

    def run(spark, folder):
        from pacsloom.plans.classification import picks

        ids = picks(spark, folder).select("PatientID").distinct()
        return job(spark, folder, ids.selectExpr("PatientID", "sha2(PatientID, 256) AS subject"))

    return run


def _pairs():
    pairs = []
    for name in PLAN_MODULES:
        module = importlib.import_module(f"pacsloom.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(module, job):
                    run = getattr(module, job)
                    subjects = inspect.signature(run).parameters.get("subjects")
                    # A job that can do without subject labels runs without them, as its SQL does.
                    run = _with_digests(run) if subjects and subjects.default is subjects.empty else run
                    pairs.append(pytest.param(run, getattr(module, attr), id=job))
    return pairs


PAIRS = _pairs()


def test_every_job_module_has_sql():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_small(spark, sf0001, compare_with_sql, job, sql):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        compare_with_sql(job(spark, sf0001), sf0001, sql)
