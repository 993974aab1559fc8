"""Series and image report sets against a brute-force count in pandas."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest

from pacsloom.operators import profiling as prof
from pacsloom.plans import profiling as plans

from conftest import rows_of


def _label(value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return "NaN"
    if isinstance(value, str):
        return "_EMPTY_" if value == "" else value
    return str(value)


def _brute_fields(rows, fields):
    want = Counter()
    for row in rows:
        for f in fields:
            want[(f, _label(row[f]))] += 1
    return want


@pytest.mark.parametrize("table,profile", [("series_responses", prof.series_profile), ("image_responses", prof.image_profile)])
def test_field_counts_match_brute_force(spark, odd_folder, table, profile):
    df = spark.read.parquet(f"{odd_folder}/{table}.parquet")
    got = Counter({(r.field, r.value): r.n for r in profile(df)["fields"].collect()})
    assert got == _brute_fields(df.collect(), prof.LEVEL_FIELDS)


def test_series_joint_counts_match_brute_force(spark, odd_folder):
    df = spark.read.parquet(f"{odd_folder}/series_responses.parquet")
    cols = prof.SERIES_REPORT_GROUPINGS[0][1]
    got = Counter({tuple(r[c] for c in cols): r.n for r in prof.series_profile(df)["ModDescPart"].collect()})
    want = Counter(tuple(_label(r[c]) for c in cols) for r in df.collect())
    assert got == want


def test_ctmr_keeps_only_ct_and_mr(spark):
    rows = [("CT", "a"), ("MR", "b"), ("US", "c"), (None, "d")]
    df = spark.createDataFrame(rows, "Modality string, SeriesDescription string")
    fields = prof.series_profile(df, ctmr=True)["fields"]
    got = {(r.field, r.value): r.n for r in fields.collect()}
    assert got == {("Modality", "CT"): 1, ("Modality", "MR"): 1, ("SeriesDescription", "a"): 1, ("SeriesDescription", "b"): 1}


def test_image_report_counts_errors_when_present(spark):
    # Made-up index rows: one unreadable file, one file with a warning.
    rows = [("f1", "bad header", None, "MR"), ("f2", None, "padding", "MR"), ("f3", None, None, "CT")]
    df = spark.createDataFrame(rows, "dicom_filepath string, error string, warnings string, Modality string")
    reports = prof.image_profile(df)
    assert {r.value: r.n for r in reports["errors"].collect()} == {"bad header": 1, None: 2}
    assert {r.value: r.n for r in reports["warnings"].collect()} == {"padding": 1, None: 2}


def test_stacked_reports_hold_every_report(spark, sf0001):
    stacked = plans.series_profile_report(spark, sf0001)
    names = {r.report for r in stacked.select("report").distinct().collect()}
    assert names == {"missing", "fields", "ModDescPart"}
    sample = stacked.filter("report = 'fields'").first()
    assert set(json.loads(sample.key)) == {"field", "value"}


def test_profile_dispatches_by_level(spark, sf0001):
    series = spark.read.parquet(f"{sf0001}/series_responses.parquet")
    assert set(prof.profile(series, "SERIES").tables()) == {"missing", "fields", "ModDescPart"}
    studies = spark.read.parquet(f"{sf0001}/study_responses.parquet")
    assert "Modality" in prof.profile(studies, "study", ctmr=True).tables()
    with pytest.raises(ValueError):
        prof.profile(series, "patient")


def test_study_set_agrees_with_the_single_reports(spark, odd_folder):
    studies = spark.read.parquet(f"{odd_folder}/study_responses.parquet")
    reports = prof.study_profile(studies)
    alone = {
        "has": prof.content_crosstab(studies),
        "year": prof.studies_per_year(studies),
        "Modality": prof.modality_counts(studies),
        "PartDesc_by_modality": prof.modality_breakdown(studies),
    }
    for name, want in alone.items():
        assert reports[name].columns == want.columns
        assert rows_of(reports[name].collect()) == rows_of(want.collect()), name
    kept = [r for r in studies.collect() if (r.NumberOfStudyRelatedInstances or 0) > 0]
    assert sum(r.n for r in reports["PartDesc"].collect()) == len(kept)
    assert sum(r.n for r in reports["fields"].collect()) == 5 * len(kept)


@pytest.mark.parametrize("report", [plans.study_profile_report, plans.series_profile_report, plans.image_profile_report])
def test_a_report_set_takes_two_scans(spark, sf0001, report):
    plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line for line in plan.splitlines()) == 2
