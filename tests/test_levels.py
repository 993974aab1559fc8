"""Query-level projection and flat layouts of sequences, against a direct
reconstruction in Python."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from pacsloom.operators import levels
from pacsloom.plans import harvest

ITEMS = "array<struct<PatientID:string,IssuerOfPatientID:string,TypeOfPatientID:string>>"


def test_project_level_orders_types_and_fills(spark):
    df = spark.createDataFrame(
        [("1.2", "12", "MR", "x")],
        "SeriesInstanceUID string, SeriesNumber string, Modality string, Extra string",
    )
    out = levels.project_level(df, "series")
    assert out.columns == list(levels.SERIES_LEVEL)
    row = out.first()
    assert row.QueryRetrieveLevel == "SERIES"
    assert levels.project_level(df, "image").first().QueryRetrieveLevel == "IMAGE"
    assert row.SeriesNumber == 12 and row.Modality == "MR" and row.StudyInstanceUID is None
    assert dict(out.dtypes)["NumberOfSeriesRelatedInstances"] == "bigint"
    study = levels.project_level(df, "STUDY")
    assert study.first().QueryRetrieveLevel == "STUDY"
    assert isinstance(study.schema["OtherPatientIDsSequence"].dataType, T.ArrayType)
    with pytest.raises(ValueError):
        levels.project_level(df, "PATIENT")


def test_flatten_sequences_one_column_per_item_and_child(spark):
    rows = [
        ("s1", [("A", "NHS", None), ("B", None, "TEXT")]),
        ("s2", []),
        ("s3", None),
        ("s4", [("C", "X", "Y")]),
    ]
    df = spark.createDataFrame(rows, f"uid string, Seq {ITEMS}")
    flat = levels.flatten_sequences(df)
    children = ["PatientID", "IssuerOfPatientID", "TypeOfPatientID"]
    assert flat.columns == ["uid"] + [f"Seq.{i}.{c}" for i in range(2) for c in children]
    got = {r[0]: tuple(r[1:]) for r in flat.collect()}
    for uid, items in rows:
        want = []
        for i in range(2):
            item = items[i] if items and i < len(items) else (None, None, None)
            want.extend(item)
        assert got[uid] == tuple(want)


def test_all_empty_sequence_adds_no_column(spark):
    df = spark.createDataFrame([("s1", []), ("s2", None)], f"uid string, Seq {ITEMS}")
    assert levels.flatten_sequences(df).columns == ["uid"]


def test_flatten_respects_the_width_limit(spark):
    df = spark.createDataFrame([("s1", [("A", "B", "C")] * 5)], f"uid string, Seq {ITEMS}")
    with pytest.raises(ValueError, match="more than"):
        levels.flatten_sequences(df, max_columns=10)


def test_flat_study_index_keeps_every_row_and_item(spark, odd_folder):
    flat = harvest.flat_study_index(spark, odd_folder)
    source = spark.read.parquet(f"{odd_folder}/study_responses.parquet").collect()
    assert flat.count() == sum(max(len(r.OtherPatientIDsSequence or []), 1) for r in source)
    items_in = sorted(x.PatientID for r in source for x in r.OtherPatientIDsSequence or [] if x.PatientID is not None)
    ids = flat.select("`OtherPatientIDsSequence.PatientID`").filter("`OtherPatientIDsSequence.PatientID` is not null")
    assert sorted(r[0] for r in ids.collect()) == items_in


def test_a_study_with_very_many_other_ids_stays_narrow(spark):
    rows = [("s1", [(f"P{i}", None, None) for i in range(100)], "a"), ("s2", [], "b"), ("s3", None, "c")]
    long_form = levels.sequence_rows(spark.createDataFrame(rows, f"uid string, Seq {ITEMS}, f string"), "Seq")
    assert long_form.columns == ["uid", "Seq.Item", "Seq.PatientID", "Seq.IssuerOfPatientID", "Seq.TypeOfPatientID", "f"]
    got = sorted(tuple(r)[:3] for r in long_form.collect() if r.uid == "s1")
    assert got == [("s1", i, f"P{i}") for i in range(100)]
    assert [tuple(r) for r in long_form.filter("uid != 's1'").sort("uid").collect()] == [
        ("s2", None, None, None, None, "b"),
        ("s3", None, None, None, None, "c"),
    ]
