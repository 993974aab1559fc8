"""Series-level OMOP tables: every link leads to a row."""

import datetime

import pytest

from pacsloom.plans import omop_series

DAY = datetime.date(2020, 1, 2)


@pytest.fixture(scope="module")
def occurrences(spark):
    studies = spark.createDataFrame(
        [(2, 7, 2, 2, 50, DAY, "st1", "A2"), (1, 7, 1, 1, 40, DAY, "st1", "A1"), (3, 8, 3, 3, 0, None, "st2", None)],
        "image_occurrence_id long, person_id long, procedure_occurrence_id long, visit_occurrence_id long, "
        "anatomic_site_concept_id long, image_occurrence_date date, image_study_UID string, accession_id string",
    )
    series = spark.createDataFrame(
        [("b", "st1", "MR"), ("a", "st1", None), ("c", "st2", "??"), ("", "st2", "MR"), ("d", "gone", "MR"), ("e", None, "MR")],
        "SeriesInstanceUID string, StudyInstanceUID string, Modality string",
    )
    codes = spark.createDataFrame([("MR", "[11]"), ("CT", "[12, 13]")], "ModalitiesInStudy string, concept_ids string")
    return omop_series.series_occurrences(series, studies, codes)


def test_occurrences_by_hand(occurrences):
    assert sorted(tuple(r) for r in occurrences.collect()) == [
        (1, 7, 1, 1, 40, DAY, "st1", "a", 0, "A1"),
        (2, 7, 1, 1, 40, DAY, "st1", "b", 11, "A1"),
        (3, 8, 3, 3, 0, None, "st2", "c", 0, None),
    ]


def test_measurements_and_features_by_hand(spark, occurrences):
    images = spark.createDataFrame(
        [("a", "2", 9.0, 9.0, 9.0, 9.0), ("a", "1", 5.0, None, 0.0, None), ("b", "1", None, None, None, 90.0), ("d", "1", 1.0, 1.0, 1.0, 1.0)],
        "SeriesInstanceUID string, SOPInstanceUID string, SliceThickness double, RepetitionTime double, EchoTime double, FlipAngle double",
    )
    measured = omop_series.series_measurements(occurrences, images)
    columns = ["measurement_id", "image_occurrence_id", "measurement_source_value", "value_as_number", "person_id"]
    assert sorted(tuple(r) for r in measured.select(*columns).collect()) == [
        (1, 1, "EchoTime", 0.0, 7), (2, 1, "SliceThickness", 5.0, 7), (3, 2, "FlipAngle", 90.0, 7)]
    features = omop_series.measurement_features(measured, 99)
    columns = ["image_feature_event_id", "image_occurrence_id", "image_feature_event_field_concept_id"]
    assert sorted(tuple(r) for r in features.select(*columns).collect()) == [(1, 1, 99), (2, 1, 99), (3, 2, 99)]


def test_written_tables_link_to_each_other(spark, sf0001, tmp_path):
    series = omop_series.convert_series_to_omop(spark, sf0001, str(tmp_path))
    measurement, feature = (spark.read.parquet(str(tmp_path / t)) for t in ("measurement", "image_feature"))
    n = measurement.count()
    assert n == measurement.select("measurement_id").distinct().count() == feature.count() > 0
    links = feature.join(measurement, (feature.image_feature_event_id == measurement.measurement_id) & (feature.person_id == measurement.person_id))
    assert links.select("measurement_id").distinct().count() == n
    assert feature.join(series, ["image_occurrence_id", "person_id"]).count() == n


def test_null_keys_are_refused(occurrences):
    with pytest.raises(ValueError, match="person_id"):
        omop_series.check_links(occurrences.selectExpr("* except (person_id)", "nullif(person_id, 8) person_id"))
