"""Jobs that write their tables: formats, save modes and checks, read back."""

from __future__ import annotations

import warnings

import pytest

from pacsloom.plans import classification, identifiers, profiling

from conftest import rows_of


def test_identifier_tables_written(spark, sf0001, tmp_path):
    study_numbers = identifiers.write_identifier_tables(spark, sf0001, str(tmp_path / "ids"))
    assert rows_of(study_numbers.collect()) == rows_of(identifiers.nhs_number_per_study(spark, sf0001).collect())


def test_study_profile_written_per_report(spark, sf0001, tmp_path):
    written = profiling.write_study_profile(spark, sf0001, str(tmp_path / "profile"), ctmr=True)
    paths = {r.report: r.path for r in written.collect()}
    assert {"missing", "fields", "Modality"} <= set(paths)
    assert spark.read.parquet(paths["missing"]).count() > 0


def test_picks_written_with_reason_counts(spark, sf0001, tmp_path):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        table, counts = classification.write_picks(spark, sf0001, str(tmp_path / "picks"))
        want = classification.pick_reason_counts(spark, sf0001)
    assert rows_of(counts.collect()) == rows_of(want.collect())
    assert spark.read.parquet(str(tmp_path / "picks.parquet")).count() == sum(r.n for r in counts.collect())
    csv = spark.read.option("header", True).csv(str(tmp_path / "picks_reasons.csv"))
    assert {(r.reason, int(r.n)) for r in csv.collect()} == {(r.reason, r.n) for r in counts.collect()}
