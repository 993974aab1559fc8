"""The shareable study index and its key tables."""

import re

import pytest

from pacsloom.plans import pseudonyms

SECRET = "a secret made up for the test"


def test_rows_by_hand(spark):
    rows = [("p1", "s1", "20200110", "HEAD"), ("p1", "s2", "20200103", "HEAD"), ("p1", "s2", "bad", None), ("p2", "p1", "20200101", "CHEST")]
    schema = "PatientID string, StudyInstanceUID string, StudyDate string, StudyDescription string"
    usable = spark.createDataFrame(rows, schema).selectExpr(
        "*", "'1000' StudyTime", "array('CT') ModalitiesInStudy", "'' BodyPartExamined",
        "2L NumberOfStudyRelatedSeries", "3L NumberOfStudyRelatedInstances", "'A' AccessionNumber",
    )
    concepts = spark.createDataFrame([("HEAD", 7)], "StudyDescription string, concept_id long")
    found = pseudonyms.pseudonymised_index(usable, concepts, SECRET).collect()
    again = pseudonyms.pseudonymised_index(usable.limit(1), concepts, SECRET).first()
    other = pseudonyms.pseudonymised_index(usable.limit(1), concepts, SECRET + ".").first()
    assert sorted((r["days_since_first"] is None, r["days_since_first"], r["procedure_id"]) for r in found if r["procedure_id"]) == [
        (False, 0, 7), (False, 7, 7)]
    assert len({r["subject"] for r in found}) == 2 and len({r["study"] for r in found}) == 3
    # The same text as a patient and as a study has nothing in common.
    assert not {r["subject"] for r in found} & {r["study"] for r in found}
    assert again["subject"] in {r["subject"] for r in found} and other["subject"] not in {r["subject"] for r in found}


@pytest.mark.parametrize("secret", [None, "", "short"])
def test_refuses_to_run_without_a_secret(spark, sf0001, tmp_path, secret):
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.write_pseudonymised_index(spark, sf0001, str(tmp_path / "i"), str(tmp_path / "k"), secret)
    assert not list(tmp_path.iterdir())


def test_keys_stay_out_of_the_shared_folder(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="separate"):
        pseudonyms.write_pseudonymised_index(spark, sf0001, str(tmp_path), str(tmp_path / "keys"), SECRET)


def test_secret_stays_out_of_the_plan(spark):
    from pacsloom.functions.pseudonyms import pseudonym

    plan = spark.range(1).selectExpr("string(id) x").select(pseudonym("x", SECRET, "k"))._jdf.queryExecution().toString()
    assert SECRET not in plan and SECRET.encode().hex() not in plan.lower()
