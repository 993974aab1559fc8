"""Reports and worklists against rows worked out by hand."""

import hashlib

from pacsloom.operators import bids, harvest, identifiers, quality


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_storage_layout(spark):
    images = spark.createDataFrame([("i1", "st", "se"), ("i1", "", None), ("", None, "se")], "SOPInstanceUID string, StudyInstanceUID string, SeriesInstanceUID string")
    i1, none = (f"unknown_{hashlib.sha256(t).hexdigest()}" for t in (b"i1", b""))
    found = {r["target_path"] for r in harvest.storage_layout(images).collect()}
    assert found == {"st/se/i1.dcm", f"{i1}/{i1}/i1.dcm", f"{none}/se/{none}.dcm"}


def test_retry_windows(spark):
    log = [
        ("20240101_080000-085959", "Failure"),
        ("20240101_080000-085959", "timeout"),
        ("20240101_090000-095959", "SUCCESS"),
        ("20240101_100000-105959", "Association Rejected"),
        ("20240101_110000-115959", None),
        ("20240101_121000-121959", "Failure"),
        (None, "Failure"),
    ]
    found = rows(harvest.retry_windows(spark.createDataFrame(log, "query_name string, status string")))
    assert found == [
        (f"20240101_{h}{m}000-{h}{m}959", f"20240101_{h}0000-{h}5959", f"{h}{m}000-{h}{m}959") for h in ("08", "11") for m in range(6)
    ]


def test_harvest_progress(spark):
    log = [
        ("q/series/a", 0, "Success", 10, 6),
        ("q/series/b", 0, "failure", 5, None),
        ("q/series/c", 1, "SUCCESS", 5, 4),
        ("q/images/a", 0, "Success", 4, 4),
        ("q/date/x", None, "Success", None, None),
    ]
    table = spark.createDataFrame(log, "stats_file string, pass long, status string, num_queried_studies long, num_found_studies long")
    assert rows(harvest.harvest_progress(table)) == [
        ("images", 0, 1, 4, 4, 1, 0, 1.0),
        ("series", 0, 2, 15, 6, 1, 1, 0.3),
        ("series", 1, 1, 5, 4, 1, 0, 0.5),
    ]


def test_fixed_batches(spark):
    images = spark.createDataFrame([(u,) for u in ("c", "a", "b", "a", None, "", "Z")], "SOPInstanceUID string")
    assert rows(harvest.fixed_batches(images, 2)) == [(0, ["", "Z"], 2), (1, ["a", "b"], 2), (2, ["c"], 1)]


def test_conversion_worklist(spark):
    dicom, nifti = "/p/sourcedata/dicom", "/p/sourcedata/nifti"
    listing = [(f"{dicom}/s1", True), (f"{dicom}/s1/1", True), (f"{dicom}/s1/2", True), (f"{dicom}/s1/2/deep", True), (f"{dicom}/s1/3", False)]
    table = spark.createDataFrame([*listing, (f"{nifti}/s1/2", True)], "path string, is_dir boolean")
    assert rows(bids.conversion_worklist(table, "/p")) == [(f"{dicom}/s1/1", "s1", "1", f"{nifti}/s1/1", "ses-s1_run-1_%d")]


def test_late_study_responses(spark):
    window = "x/20240102_080000-085959.parquet"
    studies = [
        ("in", "20240102", "0830", window),
        ("late", "20240101", "083000.5", window),
        ("late", "20240101", "083000.5", window),
        ("hour", "20240102", "0900", window),
        ("early", "20240104", "0800", window),
        ("odd", "2024-01-01", "0800", window),
        ("odd", "20240101", "08", window),
    ]
    found = quality.late_study_responses(spark.createDataFrame(studies, "StudyInstanceUID string, StudyDate string, StudyTime string, filename string"))
    assert rows(found.select("StudyInstanceUID", "days_late")) == [("early", -2), ("hour", 0), ("late", 1), ("late", 1)]


def test_conflicting_study_responses(spark):
    studies = [
        ("a", "p", "x", "20240101", None, ["CT"]),
        ("a", "p ", "x", "20240101", "HEAD", ["CT"]),
        ("a", "p", "x", "20240101", "head", ["CT", "PR"]),
        ("b", "p", None, None, None, None),
        ("b", "p", None, None, None, None),
        ("", "1", None, None, None, None),
        ("", "2", None, None, None, None),
    ]
    schema = "StudyInstanceUID string, PatientID string, AccessionNumber string, StudyDate string, StudyDescription string, ModalitiesInStudy array<string>"
    assert rows(quality.conflicting_study_responses(spark.createDataFrame(studies, schema))) == [
        ("a", "ModalitiesInStudy", 2, 3),
        ("a", "PatientID", 2, 3),
        ("a", "StudyDescription", 3, 3),
    ]


def test_accession_uid_conflicts(spark):
    studies = [("A", "2"), ("A", "1"), ("A", "1"), ("B", "1"), ("A ", "9"), ("", "1"), ("", "2"), (None, "1"), ("B", ""), ("B", None)]
    found = quality.accession_uid_conflicts(spark.createDataFrame(studies, "AccessionNumber string, StudyInstanceUID string"))
    assert rows(found) == [("A", 2, ["1", "2"])]


def test_series_per_study_mismatch(spark):
    series = [("a", "1", 10), ("a", "1", 10), ("a", "2", 5), ("b", "3", None), ("b", "4", 2), ("c", "5", 1)]
    studies = [("a", 15), ("a", 9), ("b", 3), ("d", 4)]
    found = quality.series_per_study_mismatch(
        spark.createDataFrame(studies, "StudyInstanceUID string, NumberOfStudyRelatedInstances long"),
        spark.createDataFrame(series, "StudyInstanceUID string, SeriesInstanceUID string, NumberOfSeriesRelatedInstances long"),
    )
    assert rows(found) == [("b", 2, 3), ("c", 1, None)]


def test_request_failures_by_hour(spark):
    log = [("2024-01-01 08:10:00", "Success", 2.0), ("2024-01-02 08:59:59", "timeout", None), ("2024-01-02 09:00:00", "SUCCESS", None)]
    found = quality.request_failures_by_hour(spark.createDataFrame(log, "start_time string, status string, duration double"))
    assert rows(found) == [(8, 2, 1, 0.5, 2.0), (9, 1, 0, 0.0, None)]


def test_studies_per_patient(spark):
    usable = spark.createDataFrame([("p", "1"), ("p", "1"), ("p", "2"), ("q", "3"), ("r", "3"), ("r ", "4")], "PatientID string, StudyInstanceUID string")
    assert rows(quality.studies_per_patient(usable.selectExpr("*", "1L NumberOfStudyRelatedInstances"))) == [(1, 3), (2, 1)]


def test_patient_linkage_conflicts(spark):
    usable = spark.createDataFrame([("p", "1"), ("p", "2"), ("q", "2"), ("q", "2"), ("r", "3")], "PatientID string, StudyInstanceUID string")
    numbers = spark.createDataFrame([("1", 11), ("2", 22)], "StudyInstanceUID string, nhs_number long")
    assert rows(identifiers.patient_linkage_conflicts(usable, numbers)) == [("local_to_many", "p", 2), ("number_to_many", "22", 2)]


def test_series_against_their_worklist(spark):
    worklist = [("a", 2), ("b", 1), ("c", 3), ("d", 1)]
    series = [("a", "1"), ("a", "2"), ("a", "2"), ("c", "3"), ("c", ""), ("c", None), ("d", "4"), ("d", "5")]
    found = harvest.series_reconciliation(
        spark.createDataFrame(worklist, "StudyInstanceUID string, NumberOfStudyRelatedSeries long"),
        spark.createDataFrame(series, "StudyInstanceUID string, SeriesInstanceUID string"),
    )
    assert rows(found) == [("a", 2, 2, 3, "complete"), ("b", 1, 0, 0, "missing"), ("c", 3, 1, 1, "partial"), ("d", 1, 2, 2, "excess")]


def test_batches_against_their_series(spark):
    batches = spark.createDataFrame([("a", 2, 0), ("b", 1, 0), ("c", 1, 4)], "StudyInstanceUID string, NumberOfStudyRelatedSeries long, chunk long")
    series = [("a", "1"), ("a", "1"), ("b", "2"), ("x", "9"), ("a", "")]
    found = harvest.reconcile_batches(batches, spark.createDataFrame(series, "StudyInstanceUID string, SeriesInstanceUID string"))
    assert rows(found) == [(0, 2, 3, 2, 2, 3, "partial"), (4, 1, 1, 0, 0, 0, "missing")]


def test_modality_set_mismatch(spark):
    studies = [("a", ["CT", "PR"]), ("a", ["CT"]), ("b", ["MR", None]), ("c", None), ("d", ["CT"]), ("", ["CT"])]
    series = [("a", "CT"), ("a", "SR"), ("b", "MR"), ("b", None), ("c", "US"), ("", "MR")]
    found = quality.modality_set_mismatch(
        spark.createDataFrame(studies, "StudyInstanceUID string, ModalitiesInStudy array<string>"),
        spark.createDataFrame(series, "StudyInstanceUID string, Modality string"),
    )
    assert rows(found) == [("a", ["CT", "PR"], ["CT", "SR"], ["PR"], ["SR"]), ("c", [], ["US"], [], ["US"])]
