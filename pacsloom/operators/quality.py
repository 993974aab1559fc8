"""Data quality checks over harvested responses and request logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import with_ordinal
from .skew import DEFAULT_HOT_ROWS, lookup_join
from .studies import usable_studies, with_study_datetime

# Attributes whose disagreement between repeated responses is reported.
CONFLICT_ATTRIBUTES = ("PatientID", "AccessionNumber", "StudyDate", "StudyDescription", "ModalitiesInStudy")

# Window named in a shard file: date, start and end time of the request.
WINDOW_PATTERN = r"([0-9]{8})_([0-9]{6})-([0-9]{6})\.parquet$"


def _filled(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def late_study_responses(studies: DataFrame) -> DataFrame:
    """Rows whose study date and time fall outside their request window.

    The window comes from the shard file name; the study time is its first
    six leading digits padded with zeros. Rows with an unparsable date or
    time, or a file name without a window, are not listed.
    """
    w_date = F.regexp_extract("filename", WINDOW_PATTERN, 1)
    w_start = F.regexp_extract("filename", WINDOW_PATTERN, 2)
    w_end = F.regexp_extract("filename", WINDOW_PATTERN, 3)
    digits = F.regexp_extract("StudyTime", "^[0-9]+", 0)
    t6 = F.rpad(F.substring(digits, 1, 6), 6, "0")
    study_day = F.when(F.col("StudyDate").rlike("^[0-9]{8}$"), F.try_to_date("StudyDate", "yyyyMMdd"))
    window_day = F.try_to_date(w_date, "yyyyMMdd")
    parsable = (
        study_day.isNotNull() & F.col("StudyTime").rlike("^[0-9]{4}") & window_day.isNotNull()
    )
    inside = (F.col("StudyDate") == w_date) & (t6 >= w_start) & (t6 <= w_end)
    late = studies.filter(F.coalesce(parsable & ~inside, F.lit(False)))
    return late.select(
        "StudyInstanceUID",
        "StudyDate",
        "StudyTime",
        "filename",
        F.datediff(window_day, study_day).cast("long").alias("days_late"),
    )


def conflicting_study_responses(studies: DataFrame) -> DataFrame:
    """(UID, attribute) pairs whose repeated responses disagree.

    Attributes are unpivoted to text (lists as JSON, null kept as null, so
    null counts as one value) and reduced to distinct values per UID before
    counting, so a UID repeated very often is combined map-side.
    """
    keyed = studies.filter(_filled(F.col("StudyInstanceUID")))
    values = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                (F.to_json(F.col(a)) if a == "ModalitiesInStudy" else F.col(a)).alias("value"),
            )
            for a in CONFLICT_ATTRIBUTES
        ]
    )
    long_form = keyed.select("StudyInstanceUID", F.inline(values))
    per_value = long_form.groupBy("StudyInstanceUID", "attribute", "value").agg(F.count(F.lit(1)).alias("_rows"))
    per_attr = per_value.groupBy("StudyInstanceUID", "attribute").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("_rows").alias("n_rows")
    )
    return per_attr.filter(F.col("n_values") > 1)


def accession_uid_conflicts(studies: DataFrame) -> DataFrame:
    """Accession numbers carried by more than one study UID, with the UIDs."""
    pairs = (
        studies.filter(_filled(F.col("AccessionNumber")) & _filled(F.col("StudyInstanceUID")))
        .select("AccessionNumber", "StudyInstanceUID")
        .distinct()
    )
    grouped = pairs.groupBy("AccessionNumber").agg(
        F.count(F.lit(1)).alias("n_uids"), F.array_sort(F.collect_list("StudyInstanceUID")).alias("uids")
    )
    return grouped.filter(F.col("n_uids") >= 2)


def series_per_study_mismatch(studies: DataFrame, series: DataFrame) -> DataFrame:
    """Studies whose series-level instance totals differ from the study answer."""
    per_series = series.select(
        "StudyInstanceUID", "SeriesInstanceUID", "NumberOfSeriesRelatedInstances"
    ).distinct()
    totals = per_series.groupBy("StudyInstanceUID").agg(
        F.sum(F.coalesce(F.col("NumberOfSeriesRelatedInstances"), F.lit(0))).cast("long").alias("instances_series")
    )
    study_max = studies.groupBy("StudyInstanceUID").agg(
        F.max("NumberOfStudyRelatedInstances").alias("instances_study")
    )
    joined = totals.join(study_max, totals["StudyInstanceUID"] == study_max["StudyInstanceUID"], "left").select(
        totals["StudyInstanceUID"], "instances_series", "instances_study"
    )
    return joined.filter(
        F.col("instances_study").isNull() | (F.col("instances_series") != F.col("instances_study"))
    )


def modality_set_mismatch(studies: DataFrame, series: DataFrame) -> DataFrame:
    """Studies whose study-level modality set differs from their series' modalities.

    The study set is every code any response of the study lists in
    ModalitiesInStudy; the series set is every Modality of its series
    responses. Both are reduced per study (sets combine map-side, and hold
    a handful of codes) before one join on the study UID. Studies without
    series responses are not compared.
    """
    uid = F.col("StudyInstanceUID")
    codes = studies.filter(_filled(uid)).select(
        "StudyInstanceUID", F.explode(F.filter("ModalitiesInStudy", lambda x: x.isNotNull())).alias("code")
    )
    study_sets = codes.groupBy("StudyInstanceUID").agg(F.array_sort(F.collect_set("code")).alias("study_modalities"))
    series_sets = (
        series.filter(_filled(uid) & F.col("Modality").isNotNull())
        .groupBy("StudyInstanceUID")
        .agg(F.array_sort(F.collect_set("Modality")).alias("series_modalities"))
    )
    joined = series_sets.join(study_sets, "StudyInstanceUID", "left").withColumn(
        "study_modalities", F.coalesce(F.col("study_modalities"), F.array().cast("array<string>"))
    )
    return joined.select(
        "StudyInstanceUID",
        "study_modalities",
        "series_modalities",
        F.array_except("study_modalities", "series_modalities").alias("only_in_study"),
        F.array_except("series_modalities", "study_modalities").alias("only_in_series"),
    ).filter(F.col("study_modalities") != F.col("series_modalities"))


def patient_study_timeline(studies: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each patient's distinct studies in time order with days since the last.

    The sequence is a global ordinal over (patient, date, UID) minus the
    ordinal of the patient's first study, and the previous study is found by
    joining each ordinal to the one before it. The first join looks up one
    row per patient with hot patients split off to a broadcast, the second
    is on a unique ordinal, so a patient holding a large share of all
    studies never lands in one task.
    """
    dated = with_study_datetime(usable_studies(studies)).filter(F.col("study_date").isNotNull())
    firsts = dated.groupBy("PatientID", "StudyInstanceUID").agg(F.min("study_date").alias("study_date"))
    numbered = with_ordinal(firsts, ["PatientID", "study_date", "StudyInstanceUID"], "_r", tie_break=False)
    starts = numbered.groupBy("PatientID").agg(F.min("_r").alias("_r0"))
    previous = numbered.select(
        (F.col("_r") + 1).alias("_r"), F.col("PatientID").alias("_prev_pid"), F.col("study_date").alias("_prev_date")
    )
    out = lookup_join(numbered, starts, "PatientID", "inner", min_rows=hot_rows).join(previous, "_r", "left")
    return out.select(
        "PatientID",
        "StudyInstanceUID",
        "study_date",
        (F.col("_r") - F.col("_r0") + 1).alias("seq"),
        F.when(F.col("_prev_pid") == F.col("PatientID"), F.datediff("study_date", "_prev_date"))
        .cast("long")
        .alias("gap_days"),
    )


def studies_per_patient(studies: DataFrame) -> DataFrame:
    """How many patients have each number of distinct studies."""
    pairs = usable_studies(studies).select("PatientID", "StudyInstanceUID").distinct()
    per_patient = pairs.groupBy("PatientID").agg(F.count(F.lit(1)).alias("n_studies"))
    return per_patient.groupBy("n_studies").agg(F.count(F.lit(1)).alias("patients"))


def distinct_patients_per_month(studies: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Rows and distinct patients per study month of the usable studies.

    By default the patient count is exact and takes two aggregations: the
    first reduces rows to distinct (month, patient) pairs, combining
    map-side so a patient with very many studies costs one row per task,
    and the second counts pairs per month. With ``relative_sd`` the count
    comes from a HyperLogLog sketch instead; a sketch only pays off when
    that error is loose, since a tight one needs tens of thousands of
    registers per month in every task.
    """
    dated = with_study_datetime(usable_studies(studies)).filter(F.col("study_date").isNotNull())
    month = F.trunc("study_date", "month").alias("month")
    if relative_sd is not None:
        return dated.groupBy(month).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("PatientID", relative_sd).alias("patients"),
        )
    pairs = dated.groupBy(month, "PatientID").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("month").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("PatientID").alias("patients"),
    )


def request_failures_by_hour(log: DataFrame) -> DataFrame:
    """Requests, failures, failure rate and mean duration by starting hour."""
    hour = F.substring("start_time", 12, 2).try_cast("long")
    failed = ~F.coalesce(F.lower(F.col("status")) == "success", F.lit(False))
    per_hour = log.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(failed).cast("long").alias("failures"),
        F.avg("duration").alias("mean_duration"),
    )
    return per_hour.select(
        "hour", "requests", "failures", (F.col("failures") / F.col("requests")).alias("failure_rate"), "mean_duration"
    )


def image_parameter_percentiles(representatives: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of echo and repetition times.

    Over MR series, per exact description. ``percentile_approx`` keeps a
    bounded sketch per group, with rank error about ``1 / accuracy``.
    """
    mr = representatives.filter(F.col("Modality") == "MR")
    q = F.array(F.lit(0.5), F.lit(0.9))
    grouped = mr.groupBy("SeriesDescription").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("EchoTime", q, accuracy).alias("_te"),
        F.percentile_approx("RepetitionTime", q, accuracy).alias("_tr"),
    )
    return grouped.select(
        "SeriesDescription",
        "n",
        F.get("_te", 0).alias("te_p50"),
        F.get("_te", 1).alias("te_p90"),
        F.get("_tr", 0).alias("tr_p50"),
        F.get("_tr", 1).alias("tr_p90"),
    )
