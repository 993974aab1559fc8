"""Request tables for harvesting an archive, and reconciliation of its answers.

The archive client itself is outside Spark. These operators compute what it
needs (time windows, study worklists, request batches) and digest what it
returns (request logs, series and image responses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import running_totals, with_ordinal
from .studies import with_study_datetime

# Target count column per harvest level.
LEVEL_TARGETS = {
    "series": "NumberOfStudyRelatedSeries",
    "image": "NumberOfStudyRelatedInstances",
}
COUNT_COLUMNS = ("NumberOfStudyRelatedSeries", "NumberOfStudyRelatedInstances")

# Request statuses, compared case-insensitively, that need no retry.
NOT_FAILED_STATUSES = ("success", "association rejected", "skipped")


def _filled(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def study_worklist(studies: DataFrame, level: str = "series") -> DataFrame:
    """Studies still to query at ``level``, with counts summed per study UID.

    Rows with a blank UID or a target count that is null or at most 0 are
    dropped. Repeated and partial responses are summed (a null adds
    nothing), combining map-side before the shuffle on the UID.
    """
    if level not in LEVEL_TARGETS:
        raise ValueError(f"level must be one of {sorted(LEVEL_TARGETS)}, not {level!r}")
    target = F.col(LEVEL_TARGETS[level])
    kept = studies.filter(_filled(F.col("StudyInstanceUID")) & F.coalesce(target > 0, F.lit(False)))
    summed = kept.groupBy("StudyInstanceUID").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS]
    )
    return summed.withColumn("queried", F.lit(False)).withColumn("status", F.lit("pending"))


def batch_limit(size: int, pass_num: int) -> int:
    """Request weight limit of a pass: the size halved per pass, at least 1."""
    return max(1, int(size // (2 ** pass_num)))


def weighted_batches(worklist: DataFrame, level: str = "series", size: int = 300, pass_num: int = 0) -> DataFrame:
    """Chunk ids from a running sum of target counts in UID order.

    ``chunk = running // limit``; ids can skip values and a chunk can exceed
    the size. The running sum is a range-partitioned prefix sum.
    """
    limit = batch_limit(size, pass_num)
    target = LEVEL_TARGETS[level]
    staged = worklist.withColumn("target_count", F.col(target).cast("long"))
    summed = running_totals(staged, ["StudyInstanceUID"], {"running": F.col("target_count")}, tie_break=False)
    return summed.withColumn("chunk", F.floor(F.col("running") / F.lit(limit)).cast("long"))


def batch_manifest(batches: DataFrame, min_studies: int = 10) -> DataFrame:
    """One request per chunk, or one per study when chunks hold too few.

    A chunk request joins its UIDs (ascending) with a backslash and sums the
    counts. When the mean number of studies per chunk is below
    ``min_studies`` every study is requested alone. A chunk holds at most
    ``limit`` studies, so collecting its UIDs is bounded.
    """
    stats = batches.agg(
        F.count(F.lit(1)).alias("studies"), F.count_distinct("chunk").alias("chunks")
    ).first()
    mean = (stats["studies"] / stats["chunks"]) if stats["chunks"] else 0.0
    if mean >= min_studies:
        return batches.groupBy("chunk").agg(
            F.array_join(F.array_sort(F.collect_list("StudyInstanceUID")), "\\").alias("StudyInstanceUID"),
            F.count(F.lit(1)).alias("n_studies"),
            *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS],
            F.min("StudyInstanceUID").alias("first_study_id"),
            F.max("StudyInstanceUID").alias("last_study_id"),
        ).select(
            "chunk", "StudyInstanceUID", "n_studies", *COUNT_COLUMNS, "first_study_id", "last_study_id"
        )
    return batches.select(
        "chunk",
        "StudyInstanceUID",
        F.lit(1).cast("long").alias("n_studies"),
        *[F.col(c).cast("long") for c in COUNT_COLUMNS],
        F.col("StudyInstanceUID").alias("first_study_id"),
        F.col("StudyInstanceUID").alias("last_study_id"),
    )


def request_level(stats_file: Column) -> Column:
    """Harvest level of a by-study request: the second part of its log path."""
    return F.get(F.split(stats_file, "/"), 1)


def _outcome(requests: DataFrame, key: Column, name: str) -> DataFrame:
    """One status per request key: success if any attempt succeeded, else the latest attempt's."""
    success = F.lower("status") == "success"
    return requests.groupBy(key).agg(
        F.coalesce(F.max(F.when(success, F.col("status"))), F.max_by("status", F.struct("end_time", "status"))).alias(name)
    )


def update_ledger(batches: DataFrame, log: DataFrame, level: str = "series", pass_num: int = 0) -> DataFrame:
    """Record per study whether its request ran, in which pass and chunk, and how.

    A chunk request is matched on (level, pass, chunk); a single-study
    request (chunk ``study``) on its first study UID. Only a successful
    request marks its studies queried. The others stay unqueried for the next
    pass: pending after a failed chunk, with the failure's status after a
    failed single-study request. Of several attempts a success counts, else
    the latest by end time.
    """
    log_level = "images" if level == "image" else level
    reqs = log.filter(
        (request_level(F.col("stats_file")) == log_level) & (F.col("pass") == pass_num)
    ).select("chunk", "first_study_id", "status", "end_time")
    chunk_reqs = _outcome(
        reqs.filter(F.col("chunk") != "study"), F.col("chunk").try_cast("long").alias("chunk"), "_chunk_status"
    )
    study_reqs = _outcome(
        reqs.filter(F.col("chunk") == "study"), F.col("first_study_id").alias("StudyInstanceUID"), "_study_status"
    )
    joined = batches.join(chunk_reqs, "chunk", "left").join(study_reqs, "StudyInstanceUID", "left")
    chunk_ok = F.coalesce(F.lower("_chunk_status") == "success", F.lit(False))
    study_ok = F.coalesce(F.lower("_study_status") == "success", F.lit(False))
    queried = chunk_ok | study_ok
    status = (
        F.when(study_ok, F.col("_study_status"))
        .when(chunk_ok, F.col("_chunk_status"))
        .otherwise(F.coalesce("_study_status", F.lit("pending")))
    )
    return joined.select(
        "StudyInstanceUID",
        *COUNT_COLUMNS,
        queried.alias("queried"),
        F.when(queried, F.lit(pass_num)).cast("long").alias("query_pass"),
        F.when(queried, F.col("chunk")).cast("long").alias("query_chunk"),
        status.alias("status"),
        F.col("_chunk_status").alias("chunk_status"),
    )


def series_reconciliation(worklist: DataFrame, series: DataFrame) -> DataFrame:
    """Series promised by study responses against distinct series returned."""
    valid = series.filter(_filled(F.col("SeriesInstanceUID")))
    found = valid.groupBy("StudyInstanceUID").agg(
        F.count_distinct("SeriesInstanceUID").alias("found"), F.count(F.lit(1)).alias("found_rows")
    )
    joined = worklist.select(
        "StudyInstanceUID", F.col("NumberOfStudyRelatedSeries").alias("expected")
    ).join(found, "StudyInstanceUID", "left")
    found_n = F.coalesce(F.col("found"), F.lit(0)).cast("long")
    return joined.select(
        "StudyInstanceUID",
        "expected",
        found_n.alias("found"),
        F.coalesce(F.col("found_rows"), F.lit(0)).cast("long").alias("found_rows"),
        F.when(found_n == F.col("expected"), "complete")
        .when(found_n == 0, "missing")
        .when(found_n < F.col("expected"), "partial")
        .otherwise("excess")
        .alias("state"),
    )


def harvest_progress(log: DataFrame) -> DataFrame:
    """Requests, studies and statuses per (level, pass) of by-study requests."""
    by_study = log.filter(F.col("pass").isNotNull())
    success = F.lower(F.col("status")) == "success"
    per_pass = by_study.groupBy(request_level(F.col("stats_file")).alias("level"), "pass").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("num_queried_studies").cast("long").alias("studies_queried"),
        F.sum(F.coalesce(F.col("num_found_studies"), F.lit(0))).cast("long").alias("studies_found"),
        F.count_if(F.coalesce(success, F.lit(False))).cast("long").alias("successes"),
    )
    upto = Window.partitionBy("level").orderBy("pass").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("level")
    return per_pass.select(
        "level",
        "pass",
        "requests",
        "studies_queried",
        "studies_found",
        "successes",
        (F.col("requests") - F.col("successes")).alias("failures"),
        F.try_divide(F.sum("studies_found").over(upto), F.sum("studies_queried").over(every)).alias("cum_found_share"),
    )


def hourly_windows(start: Column, end: Column) -> Column:
    """Hourly request windows ``YYYYMMDD_HH0000-HH5959`` from date ``start`` to ``end``, both included."""
    days = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    hours = F.sequence(F.lit(0), F.lit(23))
    return F.flatten(
        F.transform(
            days,
            lambda d: F.transform(
                hours, lambda h: F.format_string("%s_%02d0000-%02d5959", F.date_format(d, "yyyyMMdd"), h, h)
            ),
        )
    )


def time_windows(start: str, end: str) -> Column:
    """Hourly request windows for a date range given as ``YYYY-MM-DD`` text, ends included."""
    return hourly_windows(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


BY_DATE_QUERY = "^[0-9]{8}_[0-9]{6}-[0-9]{6}$"


def unrequested_windows(log: DataFrame) -> DataFrame:
    """Hourly windows of the harvested period that no by-date request covered.

    The period runs from the first to the last date named by a by-date
    request in the log. An hour counts as requested when the log holds its
    hourly request or any of its ten-minute refinements, whatever the
    outcome (failed hours are the retry job's concern). The hours are
    generated from one row, so their number follows the length of the
    period, not the size of the archive.
    """
    by_date = log.filter(F.col("query_name").rlike(BY_DATE_QUERY))
    day = F.to_date(F.substring("query_name", 1, 8), "yyyyMMdd")
    span = by_date.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter(F.col("first").isNotNull())
    windows = span.select(F.explode(hourly_windows(F.col("first"), F.col("last"))).alias("query_name"))
    hour = F.substring(F.col("query_name"), 1, 11)
    requested = by_date.select(hour.alias("_hour")).distinct()
    gaps = windows.withColumn("_hour", hour).join(requested, "_hour", "left_anti")
    return gaps.select(
        "query_name",
        F.to_date(F.substring("query_name", 1, 8), "yyyyMMdd").alias("window_date"),
        F.substring("query_name", 10, 2).cast("int").alias("window_hour"),
    )


def retry_windows(log: DataFrame) -> DataFrame:
    """Six ten-minute windows for every failed hourly by-date request.

    Rejected associations and skipped hours are not retried; a window
    logged twice yields its rows once.
    """
    hourly = log.filter(F.col("query_name").rlike("^[0-9]{8}_([0-9]{2})0000-\\1[5]959$"))
    status = F.lower(F.col("status"))
    failed = hourly.filter(~F.coalesce(status.isin(*NOT_FAILED_STATUSES), F.lit(False)))
    windows = failed.select(
        F.col("query_name").alias("source_query_name"),
        F.substring("query_name", 1, 8).alias("_date"),
        F.substring("query_name", 10, 2).alias("_hh"),
    ).distinct()
    minutes = F.sequence(F.lit(0), F.lit(5))
    rows = windows.select("source_query_name", "_date", "_hh", F.explode(minutes).alias("_m"))
    time_range = F.format_string("%s%d000-%s%d959", F.col("_hh"), F.col("_m"), F.col("_hh"), F.col("_m"))
    return rows.select(
        F.concat_ws("_", F.col("_date"), time_range).alias("query_name"),
        "source_query_name",
        time_range.alias("time_range"),
    )


def select_studies(studies: DataFrame, windows: DataFrame) -> DataFrame:
    """Study rows that by-date request windows would return, with their window.

    A window ``YYYYMMDD_HHMMSS-HHMMSS`` holds the rows whose study date and time, cut
    to whole seconds, lie on that date and in that range, both ends included. Windows
    may overlap and be of any length: each is dealt to the hours that it touches, so
    a row meets only windows of its own hour, and each of them once.
    """
    name = F.col("query_name")
    bounds = windows.filter(name.rlike(BY_DATE_QUERY)).select(
        "query_name",
        F.substring(name, 1, 8).alias("_date"),
        F.substring(name, 10, 6).alias("_from"),
        F.substring(name, 17, 6).alias("_to"),
    )
    first, last = (F.substring(c, 1, 2).cast("int") for c in ("_from", "_to"))
    hours = (
        bounds.distinct().filter("_from <= _to").select("*", F.explode(F.sequence(first, last)).alias("_hour"))
    )
    at = F.col("study_datetime")
    rows = with_study_datetime(studies).filter(at.isNotNull()).select(
        *studies.columns,
        F.date_format(at, "yyyyMMdd").alias("_date"),
        F.hour(at).alias("_hour"),
        F.date_format(at, "HHmmss").alias("_time"),
    )
    return rows.join(hours, ["_date", "_hour"]).filter("_time between _from and _to").select(*studies.columns, "query_name")


def select_children(rows: DataFrame, studies: DataFrame) -> DataFrame:
    """Series or image rows of the listed studies (a semi join on the study UID)."""
    return rows.join(studies.select("StudyInstanceUID").distinct(), "StudyInstanceUID", "left_semi")


def replay_requests(log: DataFrame, studies: DataFrame, series: DataFrame, images: DataFrame) -> DataFrame:
    """What the harvested tables hold for every by-date request of the log.

    One row per request and study, with the distinct series and instances held for
    the study. Requests are answered whatever their status was; those without
    studies give no row.
    """
    answers = select_studies(studies.filter(_filled(F.col("StudyInstanceUID"))), log)
    answers = answers.select("query_name", "StudyInstanceUID").distinct()

    def held(rows: DataFrame, uid: str, name: str) -> DataFrame:
        pairs = rows.select("StudyInstanceUID", uid).distinct()
        return pairs.groupBy("StudyInstanceUID").agg(F.count(uid).alias(name))

    return (
        answers.join(held(series, "SeriesInstanceUID", "n_series"), "StudyInstanceUID", "left")
        .join(held(images, "SOPInstanceUID", "n_images"), "StudyInstanceUID", "left")
        .select("query_name", "StudyInstanceUID", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_series", "n_images")])
    )


def _state(found: Column, wanted: Column) -> Column:
    """How a count of what was found compares with what was asked for."""
    return (
        F.when(found == wanted, "complete").when(found == 0, "missing").when(found < wanted, "partial").otherwise("excess")
    )


def reconcile_image_requests(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Per image-level request: what it asked for and what came back.

    Responses are reduced to distinct (study, series, instance) first, so images
    sent again by a retry count once, and a study answered many times is
    combined before it meets its request.
    """
    requests = manifest.select("first_study_id", F.explode(F.split("StudyInstanceUID", r"\\")).alias("StudyInstanceUID"))
    levels = ["StudyInstanceUID", "SeriesInstanceUID", "SOPInstanceUID"]
    names = ["found_studies", "found_series", "found_instances"]
    found = (
        images.select(*levels)
        .distinct()
        .join(requests, "StudyInstanceUID")
        .groupBy("first_study_id")
        .agg(*[F.count_distinct(level).alias(name) for level, name in zip(levels, names)])
    )
    counted = manifest.join(found, "first_study_id", "left").select(
        "chunk",
        "StudyInstanceUID",
        "n_studies",
        F.col("NumberOfStudyRelatedSeries").alias("queried_series"),
        F.col("NumberOfStudyRelatedInstances").alias("queried_instances"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in names],
    )
    return counted.withColumn("state", _state(F.col("found_instances"), F.col("queried_instances")))


def reconcile_request_log(log: DataFrame, series: DataFrame, images: DataFrame) -> DataFrame:
    """What each by-study request logged against the response shard it wrote.

    Series and image rows belong to the request that their ``filename`` names. Rows
    without a request, requests without rows and requests with both all show.
    Studies are counted over both kinds of rows, with a null UID as one value.
    """
    stats_file = F.concat(F.regexp_replace("filename", r"\.parquet\z", ""), F.lit("_stats.json")).alias("stats_file")
    study = F.struct("StudyInstanceUID").alias("study")
    no_series = F.lit(None).cast("string").alias("series")
    rows = series.select(stats_file, study, no_series, F.lit(0).alias("image")).union(
        images.select(stats_file, study, F.col("SeriesInstanceUID").alias("series"), F.lit(1).alias("image"))
    )
    shards = rows.groupBy("stats_file").agg(
        F.count_distinct("study").alias("shard_studies"),
        (F.count_distinct("series") + F.count_if(F.col("image") == 0)).alias("shard_series"),
        F.sum("image").alias("shard_instances"),
    )
    kinds = ("studies", "series", "instances")
    requests = log.select(
        "stats_file",
        "status",
        *[F.col(f"num_queried_{k}").alias(f"queried_{k}") for k in kinds],
        *[F.col(f"num_found_{k}").alias(f"logged_{k}") for k in kinds],
        F.lit(True).alias("_logged"),
    )
    both = requests.join(shards.withColumn("_held", F.lit(True)), "stats_file", "full")
    same = F.lit(True)
    for k in kinds:
        same &= F.coalesce(f"logged_{k}", F.lit(0)) == F.coalesce(f"shard_{k}", F.lit(0))
    state = (
        F.when(F.col("_logged").isNull(), "unlogged")
        .when(same, "match")
        .when(F.col("_held").isNull(), "no shard")
        .otherwise("differs")
    )
    return both.select(
        *requests.columns[:-1], *[F.coalesce(f"shard_{k}", F.lit(0)).alias(f"shard_{k}") for k in kinds], state.alias("state")
    )


def reconcile_batches(batches: DataFrame, series: DataFrame) -> DataFrame:
    """Per chunk of a series-level plan: what was asked for and what came back.

    Requested: the chunk's studies and the series they promised. Found: the
    distinct studies and series among the series responses of those
    studies, and the response rows. Responses are first reduced to
    distinct (study, series) pairs with their row counts, so a study
    answered many times is combined map-side before it meets the plan.
    """
    requested = batches.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("requested_studies"),
        F.sum("NumberOfStudyRelatedSeries").cast("long").alias("requested_series"),
    )
    pairs = (
        series.filter(_filled(F.col("StudyInstanceUID")) & _filled(F.col("SeriesInstanceUID")))
        .groupBy("StudyInstanceUID", "SeriesInstanceUID")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    placed = pairs.join(batches.select("StudyInstanceUID", "chunk"), "StudyInstanceUID")
    found = placed.groupBy("chunk").agg(
        F.count_distinct("StudyInstanceUID").alias("found_studies"),
        F.count(F.lit(1)).alias("found_series"),
        F.sum("_rows").cast("long").alias("found_rows"),
    )
    joined = requested.join(found, "chunk", "left")
    found_series = F.coalesce(F.col("found_series"), F.lit(0)).cast("long")
    return joined.select(
        "chunk",
        "requested_studies",
        "requested_series",
        F.coalesce(F.col("found_studies"), F.lit(0)).cast("long").alias("found_studies"),
        found_series.alias("found_series"),
        F.coalesce(F.col("found_rows"), F.lit(0)).cast("long").alias("found_rows"),
        F.when(found_series == F.col("requested_series"), "complete")
        .when(found_series == 0, "missing")
        .when(found_series < F.col("requested_series"), "partial")
        .otherwise("excess")
        .alias("state"),
    )


def one_image_per_series(images: DataFrame, columns: list[str]) -> DataFrame:
    """The row with the lowest SOP instance UID of each series.

    The minimum of a struct led by the SOP UID picks the row; it combines
    map-side, so a series with very many instances is reduced before the
    shuffle. Ties between rows sharing a SOP UID resolve on the other
    columns, so the choice is deterministic.
    """
    others = [c for c in columns if c not in ("SeriesInstanceUID", "SOPInstanceUID")]
    picked = (
        images.filter(F.col("SeriesInstanceUID").isNotNull())
        .groupBy("SeriesInstanceUID")
        .agg(F.min(F.struct(F.col("SOPInstanceUID").isNull().alias("_sop_null"), "SOPInstanceUID", *others)).alias("_r"))
    )
    return picked.select("SeriesInstanceUID", *[F.col(f"_r.{c}").alias(c) for c in columns if c != "SeriesInstanceUID"])


def fixed_batches(images: DataFrame, n: int = 1) -> DataFrame:
    """Distinct SOP UIDs in code-point order, in consecutive batches of ``n``."""
    if n < 1:
        raise ValueError("batch size must be at least 1")
    uids = images.select("SOPInstanceUID").filter(F.col("SOPInstanceUID").isNotNull()).distinct()
    numbered = with_ordinal(uids, ["SOPInstanceUID"], "_ord", tie_break=False)
    batched = numbered.withColumn("batch", F.floor((F.col("_ord") - 1) / F.lit(n)).cast("long"))
    return batched.groupBy("batch").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_ord", "SOPInstanceUID"))), lambda s: s["SOPInstanceUID"]).alias(
            "sop_uids"
        ),
        F.count(F.lit(1)).alias("n_uids"),
    )


def storage_layout(images: DataFrame) -> DataFrame:
    """Target path ``<study>/<series>/<sop>.dcm`` of every received instance.

    A null or '' UID becomes ``unknown_`` plus a hash of the row's SOP UID,
    so equal inputs always get equal paths.
    """
    stand_in = F.concat(F.lit("unknown_"), F.sha2(F.coalesce("SOPInstanceUID", F.lit("")), 256))

    def part(name: str) -> Column:
        return F.when(_filled(F.col(name)), F.col(name)).otherwise(stand_in)

    path = F.concat(part("StudyInstanceUID"), F.lit("/"), part("SeriesInstanceUID"), F.lit("/"), part("SOPInstanceUID"), F.lit(".dcm"))
    return images.select("SOPInstanceUID", "StudyInstanceUID", "SeriesInstanceUID", path.alias("target_path"))
