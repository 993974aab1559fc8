"""File readers: listings, request logs, JSON Lines and mapping CSVs,
checked by exact round trips through files the tests write."""

from __future__ import annotations

import json

import pytest

from pacsloom.sources import files

from conftest import rows_of


def test_list_files_any_case_recursive(spark, tmp_path):
    (tmp_path / "p1" / "1").mkdir(parents=True)
    (tmp_path / "p1" / "1" / "IM00001.dcm").write_bytes(b"x" * 10)
    (tmp_path / "p1" / "1" / "IM00002.DCM").write_bytes(b"x" * 20)
    (tmp_path / "p1" / "notes.txt").write_text("not an image")
    (tmp_path / "p2").mkdir()
    (tmp_path / "p2" / "IM00003.dcm").write_bytes(b"x" * 30)
    listing = files.list_files(spark, str(tmp_path))
    got = sorted((r.path.rsplit("/", 1)[-1], r.size_bytes, r.is_dir) for r in listing.collect())
    assert got == [("IM00001.dcm", 10, False), ("IM00002.DCM", 20, False), ("IM00003.dcm", 30, False)]
    dirs = sorted(r.path.rsplit("/", 2)[-2:][-1] for r in files.directories_of(listing).collect())
    assert dirs == ["1", "p2"]


def test_list_files_without_match_is_an_error(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("nothing here")
    with pytest.raises(FileNotFoundError):
        files.list_files(spark, str(tmp_path))


def test_request_logs_round_trip(spark, odd_folder, tmp_path):
    table = spark.read.parquet(f"{odd_folder}/request_log.parquet")
    for row in table.collect():
        doc = {k: v for k, v in row.asDict().items() if k != "stats_file" and v is not None}
        target = tmp_path / row.stats_file
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(json.dumps(doc, indent=2))
    read = files.read_request_logs(spark, str(tmp_path))
    got = read.selectExpr(
        f"regexp_replace(stats_file, '^file:/*{str(tmp_path).lstrip('/')}/', '') AS stats_file",
        *files.REQUEST_LOG_SCHEMA.fieldNames(),
    )
    want = table.select("stats_file", *files.REQUEST_LOG_SCHEMA.fieldNames())
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_jsonl_to_csv_takes_the_union_of_keys(spark, tmp_path):
    lines = [{"a": 1, "b": "x"}, {"a": 2, "c": [1, 2]}, {"b": "y, with comma"}]
    source = tmp_path / "records.jsonl"
    source.write_text("\n".join(json.dumps(x) for x in lines))
    files.jsonl_to_csv(spark, str(source), str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert sorted(back.columns) == ["a", "b", "c"]
    got = sorted(((r.a, r.b, r.c) for r in back.collect()), key=repr)
    assert got == sorted([("1", "x", None), ("2", None, "[1,2]"), (None, "y, with comma", None)], key=repr)


def test_vocabulary_export_reads_tab_separated(spark, tmp_path):
    concept = "\t".join(f.name for f in files.CONCEPT_SCHEMA.fields)
    concept += "\n4180938\tImaging\tProcedure\tSNOMED\tProcedure\tS\t363679005\t20020131\t20991231\t\n"
    concept += '10\tCT of "head"\tProcedure\tSNOMED\tProcedure\t\t1\t20020131\t20991231\t\n'
    relation = "\t".join(f.name for f in files.CONCEPT_RELATIONSHIP_SCHEMA.fields)
    relation += "\n10\t4180938\tIs a\t20020131\t20991231\t\n"
    (tmp_path / "CONCEPT.csv").write_text(concept)
    (tmp_path / "CONCEPT_RELATIONSHIP.csv").write_text(relation)
    c, r = files.read_vocabulary(spark, str(tmp_path))
    got = sorted((x.concept_id, x.concept_name, x.standard_concept) for x in c.collect())
    assert got == [(10, 'CT of "head"', None), (4180938, "Imaging", "S")]
    assert [(x.concept_id_1, x.concept_id_2, x.relationship_id) for x in r.collect()] == [(10, 4180938, "Is a")]
