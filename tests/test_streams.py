"""Incremental jobs: whatever the batches and restarts, the maintained table
equals what one pass over all input states, with nothing counted twice."""

from __future__ import annotations

import duckdb
import pytest

from pacsloom.plans import streams as stream_sql
from pacsloom.streaming import jobs

from conftest import rows_of


def _split_table(spark, source_folder: str, name: str, target_folder: str, first_share: float, key: str):
    """Write table ``name`` as a folder of several files in two arrivals.

    Rows of one ``key`` value stay in one file. Returns a function that
    writes the second arrival.
    """
    df = spark.read.parquet(f"{source_folder}/{name}.parquet")
    early = df.filter(f"crc32(coalesce({key}, '')) % 100 < {int(first_share * 100)}")
    late = df.filter(f"crc32(coalesce({key}, '')) % 100 >= {int(first_share * 100)}")
    target = f"{target_folder}/{name}.parquet"
    early.repartition(3, key).write.parquet(target)
    return lambda: late.repartition(3, key).write.mode("append").parquet(target)


def _sql_rows(folder: str, name: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return rows_of(con.execute(sql).fetchall())


@pytest.mark.parametrize(
    "name,key,start,read,compact,sql",
    [
        (
            "study_responses",
            "StudyInstanceUID",
            jobs.start_study_registry_stream,
            jobs.read_study_registry,
            jobs.compact_study_registry,
            stream_sql.STUDY_REGISTRY_STREAM_SQL,
        ),
        (
            "series_responses",
            "filename",
            jobs.start_series_index_stream,
            jobs.read_series_index,
            jobs.compact_series_index,
            stream_sql.SERIES_STREAM_TO_INDEX_SQL,
        ),
        (
            "header_elements",
            "dicom_filepath",
            jobs.start_file_index_stream,
            jobs.read_file_index,
            jobs.compact_file_index,
            stream_sql.INDEX_NEW_FILES_STREAM_SQL,
        ),
    ],
)
def test_stream_survives_restart_and_new_files(spark, odd_folder, tmp_path, name, key, start, read, compact, sql):
    source = str(tmp_path / "tables")
    output = str(tmp_path / "out")
    second_arrival = _split_table(spark, odd_folder, name, source, 0.5, key)

    start(spark, source, output, max_files_per_trigger=1)
    first = read(spark, output).count()
    assert first > 0

    # A rerun with no new input changes nothing.
    start(spark, source, output, max_files_per_trigger=2)
    assert read(spark, output).count() == first

    # Compacting keeps the table the same and is not repeated without new batches.
    upto = compact(spark, output)
    assert upto is not None
    assert compact(spark, output) is None
    assert read(spark, output).count() == first

    second_arrival()
    start(spark, source, output, max_files_per_trigger=1)
    result = read(spark, output)
    got = rows_of(result.collect())
    assert got == _sql_rows(source, name, sql)
    keys = result.columns[0]
    assert result.select(keys).distinct().count() == result.count()


@pytest.mark.parametrize("broadcast_max", [0, 1_000_000])
def test_index_new_files_skips_known_files_either_way(spark, odd_folder, broadcast_max):
    from pacsloom.operators import elements as el

    elements = spark.read.parquet(f"{odd_folder}/header_elements.parquet")
    files = [r.dicom_filepath for r in elements.select("dicom_filepath").distinct().orderBy("dicom_filepath").collect()]
    known = el.build_index(elements.filter(elements.dicom_filepath.isin(files[::2])), jobs.STREAM_INDEX_KEYWORDS)
    fresh = jobs.index_new_files(elements, known, jobs.STREAM_INDEX_KEYWORDS, broadcast_max=broadcast_max)
    got = sorted(r.dicom_filepath for r in fresh.select("dicom_filepath").collect())
    assert got == sorted(set(files) - set(files[::2]))


@pytest.mark.parametrize("batch", [None, 0])
def test_restart_after_a_write_killed_before_its_data(spark, sf0001, tmp_path, batch):
    """A batch folder without data files, as a killed write leaves it, is written again."""
    output = tmp_path / "index"
    left = output / "table" / (f"_batch_id={batch}/_temporary" if batch is not None else "")
    left.mkdir(parents=True)
    jobs.start_file_index_stream(spark, sf0001, str(output))
    found = jobs.read_file_index(spark, str(output))
    files = spark.read.parquet(f"{sf0001}/header_elements.parquet").select("dicom_filepath").distinct()
    assert found.count() == files.count() == found.select("dicom_filepath").distinct().count()


def test_a_batch_reads_only_the_index_parts_of_its_folders(spark, sf0001, tmp_path):
    output = str(tmp_path / "index")
    jobs.start_file_index_stream(spark, sf0001, output)
    elements = spark.read.parquet(f"{sf0001}/header_elements.parquet")
    one = elements.filter(elements.dicom_filepath == elements.first().dicom_filepath)
    index = spark.read.parquet(f"{output}/table")
    near = jobs.in_same_folders(index, one)
    scan = next(x for x in near._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x)
    assert "folder_bucket" in scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert len(near.inputFiles()) <= len(index.inputFiles())
    assert near.select("folder_bucket").distinct().count() == 1 < index.select("folder_bucket").distinct().count()
    assert near.join(one, "dicom_filepath", "left_semi").count() == 1
