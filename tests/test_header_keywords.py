"""Which attributes become columns of the header index."""

from __future__ import annotations

import pytest

from pacsloom.operators import elements as el

NESTED = "ReferencedImageSequence.0.ReferencedSOPClassUID"
SCHEMA = "dicom_filepath string, path string, keyword string, tag long, vr string, vm string, values array<string>, message string"


@pytest.fixture(scope="module")
def headers(spark):
    rows = [
        ("/a/1.dcm", "PatientID", "PatientID", 0x00100020, "LO", "1", ["P1"], None),
        ("/a/1.dcm", NESTED, "ReferencedSOPClassUID", 0x00081150, "UI", "1", ["1.2"], None),
        ("/a/1.dcm", "0x0019104c", "0x0019104c", 0x0019104C, "UN", None, ["x", "y"], None),
        ("/a/1.dcm", "EffectiveDuration", "EffectiveDuration", 0x00180072, "DS", "1", ["1.5"], None),
        ("/a/2.dcm", "CTExposureSequence.0.CTDIvol", "CTDIvol", 0x00189345, "FD", "1", ["2"], None),
        ("/a/2.dcm", "PatientID", "PatientID", 0x00100020, "LO", "1", ["P2"], None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_nested_and_private_attributes_become_columns(headers):
    got = {r[0]: tuple(r[3:]) for r in el.build_index(headers, [NESTED, "0x0019104c"]).collect()}
    assert got == {"/a/1.dcm": ("1.2", ["x", "y"]), "/a/2.dcm": (None, None)}


def test_keywords_of_a_given_dictionary(headers):
    with pytest.raises(ValueError, match="unknown DICOM keywords: EffectiveDuration"):
        el.build_index(headers, ["EffectiveDuration"])
    known = {**el.KEYWORDS, "EffectiveDuration": (0x00180072, "DS", "1")}
    index = el.build_index(headers, ["EffectiveDuration"], dictionary=known)
    assert {r.EffectiveDuration for r in index.collect()} == {1.5, None}


def test_star_takes_every_attribute_of_the_data(headers):
    index = el.build_index(headers, ["*"])
    assert index.columns[3:] == ["0x0019104c", "CTExposureSequence.0.CTDIvol", "EffectiveDuration", "PatientID", NESTED]
    row = index.filter("dicom_filepath = '/a/1.dcm'").first()
    assert tuple(row[3:]) == (["x", "y"], None, 1.5, "P1", "1.2")
    with pytest.raises(ValueError, match="more than the limit of 6"):
        el.build_index(headers, ["*"], max_columns=6)
