"""Shard merging: drifting schemas are conformed, bad shards reported."""

from __future__ import annotations

from pyspark.sql import functions as F

from pacsloom.sources import shards

from conftest import rows_of


def _columns():
    return [f.name for f in shards.STUDY_SHARD_SCHEMA.fields]


def test_drifting_shards_merge_to_the_declared_schema(spark, odd_folder, tmp_path):
    responses = spark.read.parquet(f"{odd_folder}/study_responses.parquet")
    root = tmp_path / "shards"
    first, second = responses.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(root / "run1"))
    drifted = second.drop("OtherPatientIDsSequence", "filename")
    for name in ("NumberOfStudyRelatedSeries", "NumberOfStudyRelatedInstances"):
        drifted = drifted.withColumn(name, F.col(name).cast("double"))
    drifted.write.parquet(str(root / "run2"))
    # A shard that is not Parquet at all, made up for the test.
    (root / "run2" / "broken.parquet").write_text("not a parquet file")
    missing = str(root / "run3" / "never-written.parquet")

    merged = shards.merge_study_shards(spark, str(root), expected=[missing])
    assert merged.rows.columns == _columns()
    assert merged.rows.schema == shards.STUDY_SHARD_SCHEMA

    counts = ["NumberOfStudyRelatedSeries", "NumberOfStudyRelatedInstances"]
    want_first = first.select(*_columns())
    want_second = second.withColumn("filename", F.lit("")).withColumn(
        "OtherPatientIDsSequence", F.lit(None).cast(first.schema["OtherPatientIDsSequence"].dataType)
    ).select(*_columns())
    got = merged.rows.withColumn(
        "filename", F.when(F.col("filename").startswith("part-"), F.lit("")).otherwise(F.col("filename"))
    )
    assert rows_of(got.collect()) == rows_of(want_first.unionByName(want_second).collect())
    assert got.filter(F.col(counts[0]).isNull()).count() == want_first.unionByName(want_second).filter(
        F.col(counts[0]).isNull()
    ).count()

    report = {(r.shard.rsplit("/", 1)[-1], r.problem.split(":")[0]) for r in merged.report.collect()}
    assert report == {("broken.parquet", "unreadable"), ("never-written.parquet", "missing")}


def test_dedupe_keeps_exact_repeats_once(spark, odd_folder, tmp_path):
    responses = spark.read.parquet(f"{odd_folder}/study_responses.parquet").select(*_columns())
    root = tmp_path / "shards"
    responses.write.parquet(str(root / "a"))
    responses.limit(50).write.parquet(str(root / "b"))
    kept = shards.merge_study_shards(spark, str(root)).rows
    deduped = shards.merge_study_shards(spark, str(root), dedupe=True).rows
    assert kept.count() == responses.count() + 50
    assert rows_of(deduped.collect()) == rows_of(responses.distinct().collect())


def test_merged_index_is_written_with_its_report(spark, odd_folder, tmp_path):
    responses = spark.read.parquet(f"{odd_folder}/study_responses.parquet")
    responses.write.parquet(str(tmp_path / "in"))
    merged = shards.merge_study_shards(spark, str(tmp_path / "in"))
    written = shards.write_merged_shards(merged, str(tmp_path / "merged"))
    assert len(written) == 3
    assert spark.read.parquet(written[0]).count() == responses.count()


def test_rows_differing_in_any_column_stay(spark, odd_folder, tmp_path):
    one = spark.read.parquet(f"{odd_folder}/study_responses.parquet").filter("filename is not null").limit(1)
    rows = one.union(one).union(one.withColumn("BodyPartExamined", F.lit("made up"))).select(*_columns())
    rows.write.parquet(str(tmp_path / "a"))
    rows.limit(1).drop("filename").coalesce(1).write.parquet(str(tmp_path / "b"))
    merged = shards.merge_study_shards(spark, str(tmp_path), dedupe=True).rows
    assert merged.count() == 3
    assert merged.filter("filename is null").count() == 0
    assert merged.filter("filename like 'part-%.parquet'").count() == 1


def test_values_are_never_changed(spark, tmp_path):
    rows = [("a", 3.7, "12"), ("b", 4.0, "many"), ("c", None, None)]
    schema = "StudyInstanceUID string, NumberOfStudyRelatedSeries double, NumberOfStudyRelatedInstances string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "run"))
    merged = shards.merge_study_shards(spark, str(tmp_path))
    counts = ["NumberOfStudyRelatedSeries", "NumberOfStudyRelatedInstances"]
    assert sorted(tuple(r) for r in merged.rows.select("StudyInstanceUID", *counts).collect()) == [
        ("a", None, 12), ("b", 4, None), ("c", None, None)]
    report = merged.report.collect()
    assert sorted(r["problem"].split(" ")[0:2] for r in report) == [[f"{c}:", "1"] for c in sorted(counts)]
    assert all("/run/part-" in r["shard"] for r in report)


def test_table_folder_is_merged_and_written(spark, sf0001, compare_with_sql):
    compare_with_sql(shards.merged_study_index(spark, sf0001), sf0001, shards.MERGED_STUDY_INDEX_SQL)
