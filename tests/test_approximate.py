"""Approximate reports against exact answers, within their stated error."""

from __future__ import annotations

import duckdb
import numpy as np

from pacsloom.plans import harvest, quality
from pacsloom.plans.sql_fragments import USABLE_STUDIES_CTE, study_date_sql


def test_distinct_patients_per_month_within_two_percent(spark, sf001):
    got = {r.month: (r.rows, r.patients) for r in quality.distinct_patients_per_month(spark, sf001).collect()}
    sql = f"""
    WITH {USABLE_STUDIES_CTE},
    dated AS (SELECT {study_date_sql()} AS d, PatientID FROM usable)
    SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rows, count(DISTINCT PatientID) AS patients
    FROM dated WHERE d IS NOT NULL GROUP BY 1
    """
    con = duckdb.connect()
    con.execute(f"CREATE VIEW study_responses AS SELECT * FROM read_parquet('{sf001}/study_responses.parquet')")
    want = {m: (r, p) for m, r, p in con.execute(sql).fetchall()}
    assert set(got) == set(want)
    for month, (rows, patients) in want.items():
        assert got[month][0] == rows
        assert abs(got[month][1] - patients) <= 0.02 * patients


def _rank_ok(value, values, q) -> bool:
    """The value's rank range overlaps the exact rank within 1% of n."""
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    exact = q * n
    low = np.searchsorted(values, value, side="left")
    high = np.searchsorted(values, value, side="right")
    slack = max(0.01 * n, 1)
    return low - slack <= exact <= high + slack


def test_image_parameter_percentiles_within_rank_error(spark, sf001):
    got = {r.SeriesDescription: r for r in quality.image_parameter_percentiles(spark, sf001).collect()}
    reps = harvest.one_image_per_series(spark, sf001).filter("Modality = 'MR'").collect()
    groups: dict = {}
    for rep in reps:
        groups.setdefault(rep.SeriesDescription, []).append(rep)
    assert set(got) == set(groups)
    for key, group in groups.items():
        row = got[key]
        assert row.n == len(group)
        for col, p50, p90 in (("EchoTime", row.te_p50, row.te_p90), ("RepetitionTime", row.tr_p50, row.tr_p90)):
            values = [r[col] for r in group if r[col] is not None and not np.isnan(r[col])]
            if not values:
                assert p50 is None and p90 is None
                continue
            assert _rank_ok(p50, values, 0.5), (key, col, p50)
            assert _rank_ok(p90, values, 0.9), (key, col, p90)


def test_sketch_option_stays_within_two_percent(spark, sf001):
    from pacsloom.operators import quality as ql

    studies = spark.read.parquet(f"{sf001}/study_responses.parquet")
    exact = {r.month: r.patients for r in ql.distinct_patients_per_month(studies).collect()}
    sketch = {r.month: r.patients for r in ql.distinct_patients_per_month(studies, relative_sd=0.005).collect()}
    assert set(exact) == set(sketch)
    assert all(abs(sketch[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
