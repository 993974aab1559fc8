"""Replayed requests and the comparisons of requests with answers, on rows written by hand."""

from pacsloom.operators import harvest
from pacsloom.plans import harvest as jobs


def test_windows_over_several_hours_and_overlapping_ones(spark):
    studies = spark.createDataFrame(
        [("a", "20240101", "0930"), ("b", "20240101", "105959.999"), ("c", "20240101", "110000"), ("d", "20240102", "09")],
        "StudyInstanceUID string, StudyDate string, StudyTime string",
    )
    names = ["20240101_080000-105959", "20240101_080000-105959", "20240101_093000-110000", "20240101_120000-090000", None, "x"]
    windows = spark.createDataFrame([(n,) for n in names], "query_name string")
    found = sorted(tuple(r) for r in harvest.select_studies(studies, windows).select("StudyInstanceUID", "query_name").collect())
    assert found == [("a", names[0]), ("a", names[2]), ("b", names[0]), ("b", names[2]), ("c", names[2])]


def test_replayed_requests_count_each_series_and_image_once(spark):
    log = spark.createDataFrame([("20240101_000000-235959",), ("20240105_000000-235959",)], "query_name string")
    studies = spark.createDataFrame(
        [("a", "20240101", "10"), ("a", "20240101", "11"), ("b", "20240101", "12"), ("", "20240101", "12"), (None, "20240101", "12")],
        "StudyInstanceUID string, StudyDate string, StudyTime string",
    )
    series = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", "2"), (None, "3")], "StudyInstanceUID string, SeriesInstanceUID string")
    images = spark.createDataFrame([("a", "i"), ("a", "i")], "StudyInstanceUID string, SOPInstanceUID string")
    found = sorted(tuple(r) for r in harvest.replay_requests(log, studies, series, images).collect())
    assert found == [("20240101_000000-235959", "a", 2, 1), ("20240101_000000-235959", "b", 0, 0)]


def test_request_log_against_shards(spark):
    kinds = ("studies", "series", "instances")
    counts = ", ".join(f"num_{what}_{k} long" for what in ("queried", "found") for k in kinds)
    log = spark.createDataFrame(
        [
            ("s/1_stats.json", "Success", 2, 4, None, 2, 3, None),
            ("s/2_stats.json", "Success", 1, 1, None, 1, 1, None),
            ("s/3_stats.json", "Failure", 1, 1, None, 0, 0, None),
            ("i/1_stats.json", "Success", 1, 2, 9, 1, 2, 4),
        ],
        f"stats_file string, status string, {counts}",
    )
    series = spark.createDataFrame(
        [("s/1.parquet", "a", "1"), ("s/1.parquet", None, "2"), ("s/1.parquet", None, "2"), ("s/9.parquet", "a", "1")],
        "filename string, StudyInstanceUID string, SeriesInstanceUID string",
    )
    images = spark.createDataFrame([("i/1.parquet", "a", s) for s in "1122"] + [("i/1.parquet", "a", "2")], series.schema)
    found = {r["stats_file"]: tuple(r)[-4:] for r in harvest.reconcile_request_log(log, series, images).collect()}
    assert found == {
        "s/1_stats.json": (2, 3, 0, "match"),
        "s/2_stats.json": (0, 0, 0, "no shard"),
        "s/3_stats.json": (0, 0, 0, "match"),
        "s/9_stats.json": (1, 1, 0, "unlogged"),
        "i/1_stats.json": (1, 2, 5, "differs"),
    }


def test_image_requests_against_images(spark):
    manifest = spark.createDataFrame(
        [(0, "a\\b", 2, 3, 4, "a"), (1, "c", 1, 1, 5, "c"), (2, "d", 1, 1, 1, "d"), (3, "e", 1, 1, 1, "e")],
        "chunk long, StudyInstanceUID string, n_studies long, NumberOfStudyRelatedSeries long, "
        "NumberOfStudyRelatedInstances long, first_study_id string",
    )
    rows = [("a", "1", "i1"), ("a", "1", "i1"), ("a", "2", "i2"), ("b", "3", "i3"), ("b", "3", "i4"), ("c", "4", "i5")]
    rows += [("e", "6", "i7"), ("e", "6", "i8"), ("other", "9", "i9")]
    images = spark.createDataFrame(rows, "StudyInstanceUID string, SeriesInstanceUID string, SOPInstanceUID string")
    found = sorted(tuple(r) for r in harvest.reconcile_image_requests(manifest, images).collect())
    assert found == [
        (0, "a\\b", 2, 3, 4, 2, 3, 4, "complete"),
        (1, "c", 1, 1, 5, 1, 1, 1, "partial"),
        (2, "d", 1, 1, 1, 0, 0, 0, "missing"),
        (3, "e", 1, 1, 1, 1, 1, 2, "excess"),
    ]


def test_image_harvest_writes_its_plan_and_index(spark, sf0001, tmp_path):
    report = jobs.write_image_harvest(spark, sf0001, str(tmp_path / "out"))
    plan = spark.read.parquet(str(tmp_path / "out/requests"))
    index = spark.read.parquet(str(tmp_path / "out/images"))
    assert report.count() == plan.count() > 0
    assert index.count() == index.select("SeriesInstanceUID").distinct().count() > 0
