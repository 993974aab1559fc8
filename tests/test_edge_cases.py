"""Decisions of single operators on small rows built here, odd rows included."""

from __future__ import annotations

import random
import warnings

import pytest
from pyspark.sql import functions as F

from pacsloom.functions.text import clean_text
from pacsloom.operators import harvest, hierarchy, identifiers, profiling, rules

STUDY_COUNTS = "StudyInstanceUID string, NumberOfStudyRelatedSeries bigint, NumberOfStudyRelatedInstances bigint"


def test_clean_text_cuts_only_over_256(spark):
    rows = [("a" * 256,), ("b" * 257,), ("\x00 pad\t ",), (None,), ("",)]
    df = spark.createDataFrame(rows, "v string").select(clean_text(F.col("v")).alias("v"))
    got = [r.v for r in df.collect()]
    assert got == ["a" * 256, "b" * 253 + "...", "pad", None, ""]


def test_study_worklist_sums_repeats_and_drops_blanks(spark):
    rows = [
        ("1.2", 2, 10),
        ("1.2", 3, 5),
        ("1.2", 0, 7),
        ("", 4, 4),
        (None, 4, 4),
        ("1.3", None, 9),
        ("1.4", -1, 3),
    ]
    worklist = harvest.study_worklist(spark.createDataFrame(rows, STUDY_COUNTS), "series")
    got = {r.StudyInstanceUID: r.NumberOfStudyRelatedSeries for r in worklist.collect()}
    assert got == {"1.2": 5}


def test_weighted_batches_worked_example(spark):
    rows = [("a", 100, 1), ("b", 150, 1), ("c", 50, 1), ("d", 700, 1)]
    batches = harvest.weighted_batches(spark.createDataFrame(rows, STUDY_COUNTS), "series", size=300)
    got = {r.StudyInstanceUID: (r.running, r.chunk) for r in batches.collect()}
    assert got == {"a": (100, 0), "b": (250, 0), "c": (300, 1), "d": (1000, 3)}


def test_weighted_batches_halve_per_pass_never_below_one():
    assert harvest.batch_limit(300, 0) == 300
    assert harvest.batch_limit(300, 1) == 150
    assert harvest.batch_limit(300, 20) == 1


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_running_sum_ignores_partition_count(spark, partitions):
    rng = random.Random(7)
    rows = [(f"uid{rng.randrange(10**6):07d}.{i}", rng.randrange(1, 50), 1) for i in range(600)]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        batches = harvest.weighted_batches(spark.createDataFrame(rows, STUDY_COUNTS), "series", size=300)
        got = {r.StudyInstanceUID: (r.running, r.chunk) for r in batches.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    running, want = 0, {}
    for uid, weight, _ in sorted(rows):
        running += weight
        want[uid] = (running, running // 300)
    assert got == want


def test_nhs_check_digit_and_issuer(spark):
    # Made-up identifiers for the test, in the 999 range kept for testing.
    rows = [
        ("s1", "999 000 0018", "NHS", 0),
        ("s2", "9990000050", "2.16.840.1.113883.2.1.4.1", 0),
        ("s3", "9990000019", "NHS", 0),
        ("s4", "9990000000", "NHS", 0),
        ("s5", "9990000018", "LOCAL", 0),
        ("s6", "0123456789", "NHS", 0),
        ("s7", "999000001", "NHS", 0),
        ("s8", "", "NHS", 0),
    ]
    ids = spark.createDataFrame(rows, "StudyInstanceUID string, patient_id string, issuer string, n bigint")
    flagged = {r.StudyInstanceUID: (r.valid, r.nhs_number) for r in identifiers.flag_nhs_numbers(ids).collect()}
    assert flagged == {
        "s1": (True, 9990000018),
        "s2": (True, 9990000050),
        "s3": (False, None),
        "s4": (False, None),
        "s5": (False, None),
        "s6": (True, 123456789),
        "s7": (False, None),
        "s8": (False, None),
    }


def test_expand_ids_keeps_least_slot_and_drops_null_issuer(spark):
    # Made-up patient identifiers for the test.
    schema = (
        "StudyInstanceUID string, PatientID string, IssuerOfPatientID string, "
        "OtherPatientIDsSequence array<struct<PatientID:string,IssuerOfPatientID:string,TypeOfPatientID:string>>"
    )
    rows = [
        ("s1", "P1", "LOCAL", [("9990000018", "NHS", None), ("P1", "LOCAL", None), ("X", None, None)]),
        ("s2", "", "LOCAL", None),
        ("s3", None, "LOCAL", []),
    ]
    expanded = identifiers.expand_patient_ids(spark.createDataFrame(rows, schema))
    got = sorted((r.StudyInstanceUID, r.patient_id, r.issuer, r.n) for r in expanded.collect())
    assert got == [("s1", "9990000018", "NHS", 1), ("s1", "P1", "LOCAL", 0), ("s2", "", "LOCAL", 0)]


def test_hierarchy_keeps_least_level_and_lowest_parent(spark):
    root = hierarchy.IMAGING_ROOT
    concept = spark.createDataFrame(
        [
            (root, "root", "Procedure", "SNOMED", "S"),
            (10, "A", "Procedure", "SNOMED", "S"),
            (20, "B", "Procedure", "SNOMED", "S"),
            (30, "C", "Procedure", "SNOMED", "S"),
            (40, "D", "Procedure", "SNOMED", None),
            (50, "E", "Observation", "SNOMED", "S"),
            (60, "F", "Procedure", "SNOMED", "S"),
        ],
        "concept_id bigint, concept_name string, domain_id string, vocabulary_id string, standard_concept string",
    )
    edges = spark.createDataFrame(
        [
            (10, root, "Is a"),
            (20, root, "Is a"),
            (30, 20, "Is a"),
            (30, 10, "Is a"),
            (30, 10, "Is a"),
            (40, 10, "Is a"),
            (50, 10, "Is a"),
            (60, 30, "Is a"),
            (60, root, "Maps to"),
        ],
        "concept_id_1 bigint, concept_id_2 bigint, relationship_id string",
    )
    tree = hierarchy.concept_descendants(concept, edges)
    assert sorted(tuple(r) for r in tree.collect()) == [(10, 1, root), (20, 1, root), (30, 2, 10), (60, 3, 30)]
    described = hierarchy.describe_hierarchy(tree, concept).collect()
    assert [(r.concept_id, r.parent_name, r.children) for r in described] == [
        (10, "root", 1),
        (20, "root", 0),
        (30, "A", 1),
        (60, "C", 0),
    ]


def test_modality_counts_whole_tokens_once_per_row(spark):
    studies = spark.createDataFrame(
        [(["CR", "SR"], 1), (["CR", "CR"], 1), (["R"], 1), (None, 1), ([], 1), (["CT"], 0)],
        "ModalitiesInStudy array<string>, NumberOfStudyRelatedInstances bigint",
    ).withColumn("NumberOfStudyRelatedSeries", F.lit(1).cast("long"))
    got = {r.modality: r.n for r in profiling.modality_counts(studies).collect()}
    assert got == {"CR": 2, "SR": 1, "R": 1, "_missing_": 1, "_empty_": 1}


def test_classification_last_matching_rule_wins(spark):
    rows = [
        ("t1_mprage", None),
        ("T2_FLAIR", "none"),
        ("pd_t2", " "),
        ("t1map", "Gad"),
        ("localizer", "NONE"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "SeriesDescription string, ContrastBolusAgent string")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        labelled = rules.apply_rules(df).collect()
    got = [(r.SeriesDescription, r.suffix, r.acquisition, r.contrast_enhancement) for r in labelled]
    assert got == [
        ("t1_mprage", "T1w", "MPRAGE", ""),
        ("T2_FLAIR", "FLAIR", "", ""),
        ("pd_t2", "PDT2", "", ""),
        ("t1map", "T1map", "", "yes"),
        ("localizer", "unknown", "", ""),
        (None, "unknown", "", ""),
    ]


def test_rule_on_absent_column_is_skipped_with_warning(spark):
    df = spark.createDataFrame([("angio run",)], "SeriesDescription string")
    with pytest.warns(UserWarning, match="AngioFlag"):
        out = rules.apply_rules(df).first()
    assert out.suffix == "angio"


def test_pick_series_first_failing_reason(spark):
    rows = [
        ("CT", None, None),
        ("MR", "", None),
        (None, "t1", None),
        ("MR", "t1_se", None),
        ("MR", "ep2d", 1000.0),
        ("MR", "ep2d", float("nan")),
        ("MR", None, None),
    ]
    df = spark.createDataFrame(rows, "Modality string, SeriesDescription string, DiffusionBValue double")
    picked = rules.pick_series(df).collect()
    got = [(r.valid, r.reason, r.suffix) for r in picked]
    assert got == [
        (False, "Not MR", "unknown"),
        (False, "Not T1, FLAIR, or DWI", "unknown"),
        (False, "Not MR", "T1w"),
        (True, "Valid", "T1w"),
        (True, "Valid", "dwi"),
        (False, "Not T1, FLAIR, or DWI", "unknown"),
        (False, "No SeriesDescription", "unknown"),
    ]


def test_ledger_keeps_failures_for_the_next_pass(spark):
    batches = spark.createDataFrame(
        [("a", 5, 50, 0), ("b", 3, 30, 0), ("c", 2, 20, 1), ("d", 1, 10, 2), ("e", 1, 10, 2), ("f", 1, 10, 3)],
        "StudyInstanceUID string, NumberOfStudyRelatedSeries bigint, NumberOfStudyRelatedInstances bigint, chunk bigint",
    )
    log = spark.createDataFrame(
        [
            ("site/series/pass0/chunk000001_stats.json", 0, "0", None, "Success", "2025-01-02"),
            ("site/series/pass0/chunk000001_stats.json", 0, "0", None, "timeout", "2025-01-03"),
            ("site/series/pass0/chunk000002_stats.json", 0, "1", None, "Failure", "2025-01-01"),
            ("site/series/pass0/study_d_stats.json", 0, "study", "d", "timeout", "2025-01-01"),
            ("site/series/pass0/study_d_stats.json", 0, "study", "d", "association rejected", "2025-01-02"),
            ("site/series/pass0/study_e_stats.json", 0, "study", "e", "timeout", "2025-01-01"),
            ("site/series/pass0/study_e_stats.json", 0, "study", "e", "Success", "2025-01-02"),
            ("site/series/pass1/chunk000003_stats.json", 1, "1", None, "Success", "2025-01-01"),
            ("site/images/pass0/chunk000004_stats.json", 0, "1", None, "Success", "2025-01-01"),
        ],
        "stats_file string, pass bigint, chunk string, first_study_id string, status string, end_time string",
    )
    ledger = harvest.update_ledger(batches, log, "series", 0)
    got = {r.StudyInstanceUID: (r.queried, r.query_pass, r.query_chunk, r.status) for r in ledger.collect()}
    assert got == {
        "a": (True, 0, 0, "Success"),
        "b": (True, 0, 0, "Success"),
        "c": (False, None, None, "pending"),
        "d": (False, None, None, "association rejected"),
        "e": (True, 0, 2, "Success"),
        "f": (False, None, None, "pending"),
    }


def test_unrequested_windows_against_every_hour_of_the_period(spark, odd_folder):
    import datetime as dt
    import re

    log = spark.read.parquet(f"{odd_folder}/request_log.parquet")
    names = [r.query_name for r in log.select("query_name").collect()]
    by_date = [n for n in names if n is not None and re.fullmatch(r"[0-9]{8}_[0-9]{6}-[0-9]{6}", n)]
    days = sorted(dt.datetime.strptime(n[:8], "%Y%m%d").date() for n in by_date)
    requested = {n[:11] for n in by_date}
    want = set()
    day = days[0]
    while day <= days[-1]:
        for h in range(24):
            name = f"{day:%Y%m%d}_{h:02d}0000-{h:02d}5959"
            if name[:11] not in requested:
                want.add((name, day, h))
        day += dt.timedelta(days=1)
    got = {(r.query_name, r.window_date, r.window_hour) for r in harvest.unrequested_windows(log).collect()}
    assert got == want


def test_time_windows_cover_both_ends(spark):
    rows = spark.range(1).select(F.explode(harvest.time_windows("2024-02-28", "2024-03-01")).alias("w")).collect()
    names = [r.w for r in rows]
    assert len(names) == 72
    assert names[0] == "20240228_000000-005959" and names[-1] == "20240301_230000-235959"
    assert "20240229_120000-125959" in names


def test_select_studies_by_window_and_children(spark):
    studies = spark.createDataFrame(
        [
            ("a", "20240101", "101500"),
            ("b", "20240101", "1059"),
            ("c", "20240101", "11:00"),
            ("d", "20240102", "101500.123"),
            ("e", "20240101", ""),
            ("f", "20240101", None),
            ("g", "20240101", "10"),
        ],
        "StudyInstanceUID string, StudyDate string, StudyTime string",
    )
    windows = spark.createDataFrame(
        [("20240101_100000-105959",), ("20240101_101000-101959",), ("20240102_100000-105959",), ("bad",)],
        "query_name string",
    )
    got = sorted((r.StudyInstanceUID, r.query_name) for r in harvest.select_studies(studies, windows).collect())
    assert got == [
        ("a", "20240101_100000-105959"),
        ("a", "20240101_101000-101959"),
        ("b", "20240101_100000-105959"),
        ("d", "20240102_100000-105959"),
        ("g", "20240101_100000-105959"),
    ]
    series = spark.createDataFrame(
        [("a", "1"), ("a", "2"), ("c", "3"), (None, "4")], "StudyInstanceUID string, SeriesInstanceUID string"
    )
    picked = harvest.select_children(series, harvest.select_studies(studies, windows))
    assert sorted(r.SeriesInstanceUID for r in picked.collect()) == ["1", "2"]


def test_list_values_split_on_backslash_and_optionally_slash(spark):
    from pacsloom.operators import elements as el

    rows = [
        ("f", "ImageType", 0x00080008, "CS", "2-n", ["DERIVED/SECONDARY"], None),
        ("f", "ScanOptions", 0x00180022, "CS", "1-n", ["A\\B", " C "], None),
        ("f", "ScanningSequence", 0x00180020, "CS", "1-n", [], None),
        ("f", "Modality", 0x00080060, "CS", "1", ["MR"], None),
    ]
    df = spark.createDataFrame(
        rows,
        "dicom_filepath string, path string, tag bigint, vr string, vm string, values array<string>, message string",
    ).withColumn("keyword", F.col("path"))
    plain = {r.path: r.list_value for r in el.normalise_elements(df).collect()}
    slash = {r.path: r.list_value for r in el.normalise_elements(df, split_slash=True).collect()}
    assert plain == {"ImageType": ["DERIVED/SECONDARY"], "ScanOptions": ["A", "B", "C"], "ScanningSequence": [], "Modality": None}
    assert slash["ImageType"] == ["DERIVED", "SECONDARY"]
    assert slash["ScanOptions"] == ["A", "B", "C"]
