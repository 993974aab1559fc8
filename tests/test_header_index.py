"""Wide indexes of any attributes."""

import pytest

from pacsloom.operators import header_index as hi

SCHEMA = "dicom_filepath string, path string, keyword string, tag long, vr string, vm string, values array<string>, message string"


def elements(spark):
    sequence, item = "ReferencedImageSequence", "ReferencedSOPInstanceUID"
    rows = [
        ("a", "Modality", "Modality", 0x00080060, "CS", "1", [" MR\0"], None),
        ("a", "Modality", "Modality", 0x00080060, "CS", "1", [" MR\0"], None),
        ("a", "modality", "modality", 0x00080060, "CS", "1", ["x"], None),
        ("a", f"{sequence}.0.{item}", item, 0x00081155, "UI", "1", ["1.2"], None),
        ("a", f"{sequence}.1.{item}", item, 0x00081155, "UI", "1", ["1.3"], None),
        ("a", "0x00191010", "0x00191010", 0x00191010, "UN", None, ["p"], None),
        ("b", "Modality", "Modality", 0x00080060, "CS", "1", ["\0 "], None),
        ("b", "EchoTime", "EchoTime", 0x00180081, "DS", "1", ["4.5 "], None),
        ("b", "SeriesNumber", "SeriesNumber", 0x00200011, "IS", "1", ["7"], None),
        ("b", "PixelData", "PixelData", hi.PIXEL_DATA, "OW", "1", ["0"], None),
        ("bad", None, None, None, None, None, None, "ERROR: not readable"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_sequence_keyword_brings_its_items(spark):
    index = hi.wide_index(elements(spark), ["ReferencedImageSequence", "Manufacturer", "0x00191010"])
    assert index.columns[3:] == [
        "ReferencedImageSequence.0.ReferencedSOPInstanceUID",
        "ReferencedImageSequence.1.ReferencedSOPInstanceUID",
        "Manufacturer",
        "0x00191010",
    ]
    rows = {r[0]: tuple(r)[1:] for r in index.collect()}
    assert rows["a"] == (None, None, "1.2", "1.3", None, ["p"])
    assert rows["bad"] == ("not readable", None, None, None, None, None)


def test_all_attributes_are_written_and_described(spark, tmp_path):
    index = hi.wide_index(elements(spark))
    index.write.parquet(str(tmp_path / "index"))
    found = {r["dicom_filepath"]: r.asDict() for r in spark.read.parquet(str(tmp_path / "index")).collect()}
    assert found["a"]["Modality"] == "MR" and found["a"]["modality~2"] == "x" and found["b"]["Modality"] == ""
    assert (found["b"]["EchoTime"], found["b"]["SeriesNumber"]) == (4.5, 7)
    assert "PixelData" not in index.columns
    described = {tuple(r) for r in hi.describe_attributes(elements(spark)).collect()}
    assert {("Modality", 2, 1), ("modality", 1, 1), ("EchoTime", 1, 1)} < described and len(described) == 7


def test_names_and_limits(spark, tmp_path):
    with pytest.raises(ValueError, match="MadeUpName"):
        hi.wide_index(elements(spark), ["Modality", "MadeUpName"])
    (tmp_path / "own.csv").write_text('keyword,tag,vr,vm\nMadeUpName,"(0029,1001)",DS,1\n')
    own = hi.read_dictionary(spark, str(tmp_path / "own.csv"))
    assert own == {"MadeUpName": (0x00291001, "DS", "1")}
    assert dict(hi.wide_index(elements(spark), ["MadeUpName"], own).dtypes)["MadeUpName"] == "double"
    with pytest.raises(ValueError, match="more than 3"):
        hi.wide_index(elements(spark), max_columns=3)
