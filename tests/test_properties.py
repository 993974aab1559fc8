"""Properties that must hold for any input: dense ids, one chunk per study,
keys that resolve, and results that do not depend on the partition count."""

from __future__ import annotations

import warnings

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacsloom.operators import harvest
from pacsloom.operators.ordering import running_totals, with_ordinal

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.lists(st.text(alphabet="abcxyz", min_size=0, max_size=3), min_size=1, max_size=60)


@SETTINGS
@given(values=keys, partitions=st.integers(min_value=1, max_value=9))
def test_ordinal_is_dense_and_follows_the_order(spark, values, partitions):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k string, i long")
    numbered = with_ordinal(df, ["k", "i"], "ord", partitions=partitions).collect()
    ords = sorted(r.ord for r in numbered)
    assert ords == list(range(1, len(values) + 1))
    by_ord = [(r.k, r.i) for r in sorted(numbered, key=lambda r: r.ord)]
    assert by_ord == sorted(by_ord)


@SETTINGS
@given(
    weights=st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=80),
    size=st.integers(min_value=1, max_value=600),
    pass_num=st.integers(min_value=0, max_value=4),
    partitions=st.integers(min_value=1, max_value=7),
)
def test_every_study_lands_in_exactly_one_chunk(spark, weights, size, pass_num, partitions):
    rows = [(f"1.2.{i:04d}", w, 1) for i, w in enumerate(weights)]
    worklist = spark.createDataFrame(
        rows, "StudyInstanceUID string, NumberOfStudyRelatedSeries bigint, NumberOfStudyRelatedInstances bigint"
    )
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = harvest.weighted_batches(worklist, "series", size, pass_num).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    limit = max(1, size // 2**pass_num)
    running, want = 0, {}
    for uid, weight, _ in rows:
        running += weight
        want[uid] = running // limit
    assert {r.StudyInstanceUID: r.chunk for r in got} == want
    chunks = sorted(set(want.values()))
    assert chunks == sorted(chunks) and all(c >= 0 for c in chunks)


@SETTINGS
@given(sums=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=50), partitions=st.integers(1, 6))
def test_running_totals_match_a_prefix_sum(spark, sums, partitions):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(sums)], "i long, v long")
    got = running_totals(df, ["i"], {"run": F.col("v")}, partitions=partitions, tie_break=False, grand_totals=True)
    rows = sorted(got.collect(), key=lambda r: r.i)
    prefix = 0
    for r, v in zip(rows, sums):
        prefix += v
        assert r.run == prefix and r.run_total == sum(sums)


# Every character Python's str.strip() removes.
BLANKS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
texts = st.text(alphabet=st.sampled_from(list(BLANKS) + ["\x00", "a", "Z", "é", "漢", "-", "\\"]), max_size=300)


def _clean_in_python(value: str) -> str:
    out = value.replace("\x00", "").strip()
    return out if len(out) <= 256 else out[:253] + "..."


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(texts, min_size=1, max_size=20))
def test_text_cleaning_matches_python_strip(spark, values):
    from pacsloom.functions.text import clean_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    got = [r.c for r in df.select("i", clean_text(F.col("v")).alias("c")).orderBy("i").collect()]
    assert got == [_clean_in_python(v) for v in values]


def _valid_in_python(patient_id: str, issuer) -> bool:
    if issuer not in ("NHS", "2.16.840.1.113883.2.1.4.1"):
        return False
    digits = "".join(c for c in patient_id if c.isascii() and c.isdigit())
    if len(digits) != 10:
        return False
    check = 11 - sum(int(d) * w for d, w in zip(digits[:9], range(10, 1, -1))) % 11
    check = 0 if check == 11 else check
    return check != 10 and check == int(digits[9])


# Made-up identifiers: random digits with spaces, dashes and letters mixed in.
patient_ids = st.text(alphabet=st.sampled_from(list("0123456789") * 4 + [" ", "-", "A", "٣"]), min_size=0, max_size=14)
issuers = st.sampled_from(["NHS", "2.16.840.1.113883.2.1.4.1", "nhs", "LOCAL", None])


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(patient_ids, issuers), min_size=1, max_size=30))
def test_health_number_check_matches_python(spark, rows):
    from pacsloom.operators import identifiers

    df = spark.createDataFrame(
        [(f"s{i}", p, iss, 0) for i, (p, iss) in enumerate(rows)],
        "StudyInstanceUID string, patient_id string, issuer string, n bigint",
    )
    got = {r.StudyInstanceUID: r.valid for r in identifiers.flag_nhs_numbers(df).collect()}
    assert got == {f"s{i}": _valid_in_python(p, iss) for i, (p, iss) in enumerate(rows)}
