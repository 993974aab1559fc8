"""BIDS dataset manifests from picked series and a listing of the project tree.

Nothing here touches the file system: the project tree arrives as a listing
table ``(path, is_dir)``, and every step is a join against it. The outputs
are manifests (what to link, what to convert, what to name each file) that
a shell or workflow tool can carry out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.pseudonyms import pseudonym

SIDECAR_EXT = ".json"
VOLUME_EXT = ".nii.gz"

REASON_VALID = "valid"
REASON_NOT_INDEXED = "Not in DICOM index."
REASON_MULTIPLE = "Multiple matches in DICOM index."
REASON_BAD_NAME = "JSON filename does not start with expected pattern based on session and series directories."
REASON_NO_SUBJECT = "No subject of letters and digits."
REASON_SAME_NAME = "Another sidecar has the same raw data name."
REASON_SAME_VOLUME = "Another volume has the same raw data name."
REASON_NO_SUFFIX = "No suffix."
REASON_UNKNOWN_SUFFIX = "Suffix is 'unknown', so cannot assign raw filename."

# Attributes of the picked series that describe its converted files.
DESCRIPTIVE_COLUMNS = (
    "AccessionNumber",
    "StudyDescription",
    "SeriesNumber",
    "SeriesDate",
    "SeriesTime",
    "SeriesDescription",
)
LABEL_COLUMNS = ("suffix", "reconstruction", "contrast_enhancement")


def alnum(col: Column) -> Column:
    """Only the ASCII letters and digits of a text."""
    return F.regexp_replace(col, "[^a-zA-Z0-9]", "")


def parent_of(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def shell_quote(col: Column) -> Column:
    """Single-quoted shell word, with embedded quotes escaped."""
    return F.concat(F.lit("'"), F.replace(col, F.lit("'"), F.lit("'\\''")), F.lit("'"))


def _paths(listing: DataFrame, alias: str) -> DataFrame:
    return listing.select(F.col("path").alias(alias)).distinct().withColumn(f"{alias}_hit", F.lit(True))


def placed_picks(picks: DataFrame, root: str) -> DataFrame:
    """The valid picked files with the project folder their series belongs in.

    The last two directories of the file path are study and series; a path too
    short to hold both has no target. All other columns of the picks stay.
    """
    parts = F.split(F.col("dicom_filepath"), "/")
    enough = F.size(parts) >= 4
    rows = picks.filter(F.col("valid")).drop("valid", "reason")
    rows = rows.withColumns(
        {
            "study": F.when(enough, F.element_at(parts, -3)),
            "series": F.when(enough, F.element_at(parts, -2)),
            "source_dir": parent_of(F.col("dicom_filepath")),
        }
    )
    return rows.withColumn(
        "target", F.concat(F.lit(f"{root}/sourcedata/dicom/"), F.col("study"), F.lit("/"), F.col("series"))
    )


def import_manifest(picks: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Project folder each valid picked file's series directory links into.

    The status is ``exists`` when the target is listed, ``to_ln`` when only its
    parent is, else ``to_mkdir_ln``; a path too short to hold a study and a
    series gets ``invalid_path``.
    """
    rows = placed_picks(picks, root)
    targets = _paths(listing, "_t")
    parents = _paths(listing, "_p")
    joined = rows.join(targets, rows["target"] == targets["_t"], "left").join(
        parents, parent_of(rows["target"]) == parents["_p"], "left"
    )
    status = (
        F.when(F.col("target").isNull(), F.lit("invalid_path"))
        .when(F.col("_t_hit"), F.lit("exists"))
        .when(F.col("_p_hit"), F.lit("to_ln"))
        .otherwise(F.lit("to_mkdir_ln"))
    )
    return joined.select("dicom_filepath", "study", "series", "target", status.alias("import_status"), "source_dir")


def link_actions(manifest: DataFrame) -> DataFrame:
    """Shell actions that import the picked series: mkdir, then ln.

    Directories to create are distinct missing parents; links are distinct
    (source, target) pairs whose target is absent. A target that two
    different sources would link to is flagged as a duplicate.
    """
    todo = manifest.filter(F.col("import_status").isin("to_ln", "to_mkdir_ln"))
    missing = todo.filter(F.col("import_status") == "to_mkdir_ln").select(parent_of(F.col("target")).alias("target"))
    return _make_folders(missing).unionByName(_make_links(todo.select(F.col("source_dir").alias("source"), "target")))


def _make_folders(folders: DataFrame) -> DataFrame:
    """One mkdir action per distinct ``target``."""
    return folders.distinct().select(
        F.lit(1).alias("order"),
        F.lit("mkdir").alias("action"),
        F.lit(None).cast("string").alias("source"),
        "target",
        F.concat(F.lit("mkdir -p "), shell_quote(F.col("target"))).alias("command"),
        F.lit(False).alias("duplicate_target"),
    )


def _make_links(links: DataFrame) -> DataFrame:
    """One ln action per distinct ``(source, target)``; targets with several sources are flagged."""
    links = links.distinct()
    per_target = links.groupBy("target").agg(F.count(F.lit(1)).alias("_sources"))
    return links.join(per_target, "target").select(
        F.lit(2).alias("order"),
        F.lit("ln").alias("action"),
        "source",
        "target",
        F.concat(F.lit("ln -s "), shell_quote(F.col("source")), F.lit(" "), shell_quote(F.col("target"))).alias("command"),
        (F.col("_sources") > 1).alias("duplicate_target"),
    )


def rawdata_link_actions(index: DataFrame, listing: DataFrame) -> DataFrame:
    """Shell actions that build the raw data tree from ``rawdata_index``.

    Sidecars, volumes and gradient files are linked under their standard names;
    folders and links that the listing already has are left out.
    """
    files = [("sidecar", "json_file"), ("source_nifti", "nifti_file"), ("source_bval", "bval_file"), ("source_bvec", "bvec_file")]
    pairs = F.array(*[F.struct(F.col(s).alias("source"), F.col(t).alias("target")) for s, t in files])
    links = index.select(F.inline(pairs)).filter("source is not null and target is not null").distinct()
    listed = listing.select(F.col("path").alias("target"))
    todo = links.join(listed, "target", "left_anti")
    folders = todo.select(parent_of(F.col("target")).alias("target")).distinct().join(listed, "target", "left_anti")
    return _make_folders(folders).unionByName(_make_links(todo))


def publishing_links(labels: DataFrame, volumes: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Where each converted file belongs in the raw data tree, and what that takes.

    ``labels`` comes from ``sidecar_labels``, ``volumes`` from ``attach_gradients``.
    Returns ``source``, ``target`` and ``action``: ``conflict`` when another file has
    the same target, ``exists`` when the target is listed, ``ln`` when its folder is,
    else ``mkdir_ln``. Files of unmatched or misnamed sidecars, and of sidecars
    without a subject, have no row.
    """
    named = labels.filter(_publishable())
    own = converted_files(listing, root, SIDECAR_EXT).select(
        F.col("path").alias("sidecar"), F.lit("").alias("extra"), F.col("path").alias("source"), F.lit(SIDECAR_EXT).alias("_end")
    )
    beside = F.array(
        *[F.struct(F.col(c).alias("source"), F.lit(e).alias("_end")) for c, e in (("volume", VOLUME_EXT), ("bval", ".bval"), ("bvec", ".bvec"))]
    )
    files = own.unionByName(volumes.select("sidecar", "extra", F.inline(beside)).filter("source is not null"))
    target = F.concat(raw_folder(root), F.lit("/"), raw_stem(F.col("extra")), "_end")
    links = files.join(named, "sidecar").select("source", target.alias("target")).distinct()
    links = links.withColumn("_folder", parent_of(F.col("target")))
    sources = links.groupBy("target").agg(F.count(F.lit(1)).alias("_sources"))
    placed = (
        links.join(sources, "target")
        .join(_paths(listing, "_t"), F.col("target") == F.col("_t"), "left")
        .join(_paths(listing, "_p"), F.col("_folder") == F.col("_p"), "left")
    )
    action = (
        F.when(F.col("_sources") > 1, F.lit("conflict"))
        .when(F.col("_t_hit"), F.lit("exists"))
        .when(F.col("_p_hit"), F.lit("ln"))
        .otherwise(F.lit("mkdir_ln"))
    )
    return placed.select("source", "target", action.alias("action"))


def _publishable() -> Column:
    return (F.col("_match") == REASON_VALID) & F.col("acquisition").isNotNull() & (F.col("subject") != "")


def publishing_commands(links: DataFrame) -> DataFrame:
    """Shell actions for ``publishing_links``: each missing folder once, then the links."""
    todo = links.filter(F.col("action").isin("ln", "mkdir_ln"))
    folders = todo.filter("action = 'mkdir_ln'").select(parent_of(F.col("target")).alias("target"))
    return _make_folders(folders).unionByName(_make_links(todo.select("source", "target")))


def publishing_index(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Every sidecar with its labels, descriptions, raw data name and the reason for having none."""
    placed = links.select(F.col("source").alias("sidecar"), F.col("target").alias("json_file"), "action")
    reason = (
        F.when(F.col("_match") != REASON_VALID, F.col("_match"))
        .when(F.col("acquisition").isNull(), F.lit(REASON_BAD_NAME))
        .when(F.coalesce("subject", F.lit("")) == "", F.lit(REASON_NO_SUBJECT))
        .when(F.col("action") == "conflict", F.lit(REASON_SAME_NAME))
        .otherwise(F.lit(REASON_VALID))
    )
    return labels.join(placed, "sidecar", "left").withColumn("reason", reason).drop("_match", "action")


def conversion_worklist(listing: DataFrame, root: str) -> DataFrame:
    """Imported series directories with no converted counterpart yet."""
    prefix = f"{root}/sourcedata/dicom/"
    dirs = listing.filter(F.col("is_dir") & F.col("path").startswith(prefix))
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    dirs = dirs.filter(rest.rlike("^[^/]+/[^/]+$")).select(
        F.col("path").alias("dicom_dir"),
        F.substring_index(rest, "/", 1).alias("study"),
        F.substring_index(rest, "/", -1).alias("series"),
    )
    dirs = dirs.withColumn(
        "out_dir", F.concat(F.lit(f"{root}/sourcedata/nifti/"), F.col("study"), F.lit("/"), F.col("series"))
    )
    existing = listing.select(F.col("path").alias("out_dir"))
    todo = dirs.join(existing, "out_dir", "left_anti")
    return todo.select(
        "dicom_dir",
        "study",
        "series",
        "out_dir",
        F.format_string("ses-%s_run-%s_%%d", F.col("study"), F.col("series")).alias("name_pattern"),
    )


def converted_files(listing: DataFrame, root: str, ext: str) -> DataFrame:
    """Files under the converted tree with extension ``ext``: path, dir, stem."""
    files = listing.filter(~F.col("is_dir") & F.col("path").startswith(f"{root}/sourcedata/nifti/"))
    files = files.filter(F.col("path").endswith(ext))
    name = name_of(F.col("path"))
    return files.select(
        "path",
        parent_of(F.col("path")).alias("dir"),
        F.substring(name, F.lit(1), F.length(name) - len(ext)).alias("stem"),
    )


def assign_volumes(listing: DataFrame, root: str) -> DataFrame:
    """Each volume with the sidecar whose stem is its longest prefix.

    Every prefix of a volume stem is generated (one row per character) and
    equi-joined to the sidecar stems of the same directory, so no pairs of
    files are formed; the longest matching prefix wins. ``extra`` is the
    rest of the volume stem, letters and digits only.
    """
    sidecars = converted_files(listing, root, SIDECAR_EXT).select(
        F.col("path").alias("sidecar"), "dir", F.col("stem").alias("sidecar_stem")
    )
    volumes = converted_files(listing, root, VOLUME_EXT).select(
        F.col("path").alias("volume"), "dir", F.col("stem").alias("volume_stem")
    )
    prefixes = volumes.select(
        "volume", "dir", "volume_stem",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("volume_stem"), F.lit(1)))).alias("_k"),
    ).withColumn("sidecar_stem", F.expr("substring(volume_stem, 1, _k)"))
    matched = prefixes.join(sidecars, ["dir", "sidecar_stem"])
    best = matched.groupBy("volume", "dir", "volume_stem").agg(
        F.max(F.struct("_k", "sidecar", "sidecar_stem")).alias("_b")
    )
    return best.select(
        "volume",
        F.col("_b.sidecar").alias("sidecar"),
        alnum(F.expr("substring(volume_stem, _b._k + 1)")).alias("extra"),
        "dir",
        "volume_stem",
        F.col("_b.sidecar_stem").alias("sidecar_stem"),
    )


def attach_gradients(assigned: DataFrame, listing: DataFrame) -> DataFrame:
    """The ``.bval`` and ``.bvec`` files beside each volume, when listed."""
    path = F.col("path")
    kind = F.substring_index(path, ".", -1)
    files = listing.filter(~F.col("is_dir") & (path.endswith(".bval") | path.endswith(".bvec")))
    beside = files.groupBy(F.expr("left(path, length(path) - 5)").alias("_whole")).agg(
        *[F.max(F.when(kind == ext, path)).alias(ext) for ext in ("bval", "bvec")]
    )
    whole = F.concat(F.col("dir"), F.lit("/"), F.col("volume_stem"))
    return assigned.join(beside, whole == F.col("_whole"), "left").drop("_whole")


def match_sidecars(listing: DataFrame, placed: DataFrame, root: str) -> DataFrame:
    """Each sidecar tied to the picked series that belongs in its dicom folder.

    ``placed`` comes from ``placed_picks``. When exactly one series matches,
    ``picked`` holds the columns of its first file.
    """
    sidecars = converted_files(listing, root, SIDECAR_EXT).select(F.col("path").alias("sidecar"), "dir")
    sidecars = sidecars.withColumn(
        "target", F.replace(F.col("dir"), F.lit("/sourcedata/nifti/"), F.lit("/sourcedata/dicom/"))
    )
    described = [c for c in (*LABEL_COLUMNS, "PatientID", *DESCRIPTIVE_COLUMNS) if c in placed.columns]
    per_target = placed.groupBy("target").agg(
        F.count_distinct("SeriesInstanceUID").alias("n_matches"),
        F.min(F.struct("dicom_filepath", *described)).alias("picked"),
    )
    joined = sidecars.join(per_target, "target", "left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("long")
    reason = (
        F.when(n == 0, F.lit(REASON_NOT_INDEXED)).when(n > 1, F.lit(REASON_MULTIPLE)).otherwise(F.lit(REASON_VALID))
    )
    return joined.select(
        "sidecar", "target", n.alias("n_matches"), reason.alias("reason"), "dir", F.when(n == 1, F.col("picked")).alias("picked")
    )


def folder_subjects(placed: DataFrame) -> DataFrame:
    """Take the folder above the study's as subject, for archives filed by research identifier."""
    parts = F.split(F.col("dicom_filepath"), "/")
    return placed.withColumn("PatientID", F.when(F.size(parts) >= 4, F.try_element_at(parts, F.lit(-4))))


def with_subjects(placed: DataFrame, subjects: DataFrame | str) -> DataFrame:
    """Replace the hospital's patient identifier by the subject label of the dataset.

    ``subjects`` is a table with ``PatientID`` and ``subject``, one row per patient,
    or a secret from which keyed pseudonyms are made. There is no default: plain
    digests of identifiers could be traced back by trying all of them.
    """
    if not isinstance(subjects, DataFrame):
        return placed.withColumn("PatientID", pseudonym("PatientID", subjects, "subject"))
    labels = subjects.groupBy("PatientID").agg(F.min("subject").alias("_subject"))
    return placed.join(labels, "PatientID", "left").withColumn("PatientID", F.col("_subject")).drop("_subject")


def sidecar_labels(matched: DataFrame) -> DataFrame:
    """The parts of the raw data name of every sidecar of ``match_sidecars``.

    ``acquisition`` is null when the file name does not start with the study and
    series of its folder.
    """
    name = name_of(F.col("sidecar"))
    rows = matched.select(
        "sidecar",
        F.col("reason").alias("_match"),
        "picked",
        name_of(parent_of(F.col("dir"))).alias("_study"),
        name_of(F.col("dir")).alias("_series"),
        F.substring(name, F.lit(1), F.length(name) - len(SIDECAR_EXT)).alias("_stem"),
    ).withColumn("_start", F.concat(F.lit("ses-"), "_study", F.lit("_run-"), "_series"))
    described = [c for c in DESCRIPTIVE_COLUMNS if c in matched.schema["picked"].dataType.names]
    return rows.select(
        "sidecar",
        "_match",
        F.col("picked.PatientID").alias("subject"),
        alnum(F.col("_study")).alias("session"),
        alnum(F.col("_series")).alias("run"),
        F.when(F.col("_stem") == F.col("_start"), F.lit(""))
        .when(F.col("_stem").startswith(F.concat("_start", F.lit("_"))), F.expr("substring(_stem, length(_start) + 2)"))
        .alias("acquisition"),
        *[F.col(f"picked.{c}").alias(c) for c in (*LABEL_COLUMNS, *described)],
    )


def raw_stem(extra: Column) -> Column:
    """Raw data name from the columns of ``sidecar_labels``; ``extra`` ends the ``rec`` label."""
    return F.concat(
        F.lit("sub-"), "subject", _entity("ses", F.col("session")), _entity("run", F.col("run")),
        _entity("acq", alnum(F.col("acquisition"))),
        _entity("ce", F.col("contrast_enhancement")),
        _entity("rec", F.concat(F.coalesce("reconstruction", F.lit("")), extra)),
        F.lit("_"), "suffix",
    )


def raw_folder(root: str) -> Column:
    return F.concat(F.lit(f"{root}/rawdata/sub-"), "subject", F.lit("/ses-"), "session", F.lit("/anat"))


def bids_names(matched: DataFrame, root: str) -> DataFrame:
    """Standard raw data name and folder of each matched sidecar, or why there is none.

    Subject and labels are those of the matched series, session and run
    come from the study and series directories, acquisition from the part of
    the sidecar stem after ``ses-<study>_run-<series>_``. Sidecars that would
    get one name are all refused.
    """
    rows = sidecar_labels(matched)
    reason = (
        F.when(F.col("_match") != REASON_VALID, F.col("_match"))
        .when(~F.coalesce(F.col("subject").rlike(r"\A[a-zA-Z0-9]+\z"), F.lit(False)), F.lit(REASON_NO_SUBJECT))
        .when(F.col("acquisition").isNull(), F.lit(REASON_BAD_NAME))
        .when(F.coalesce("suffix", F.lit("")) == "", F.lit(REASON_NO_SUFFIX))
        .when(F.col("suffix") == "unknown", F.lit(REASON_UNKNOWN_SUFFIX))
        .otherwise(F.lit(REASON_VALID))
    )
    named = rows.select("*", reason.alias("_reason"), raw_folder(root).alias("rawdata_dir")).withColumn(
        "_raw", F.when(F.col("_reason") == REASON_VALID, F.concat("rawdata_dir", F.lit("/"), raw_stem(F.lit(""))))
    )
    # A sidecar without a name stands alone, so nameless ones do not meet in one task.
    alike = F.count(F.lit(1)).over(Window.partitionBy(F.coalesce("_raw", "sidecar")))
    named = named.withColumn("reason", F.when(alike > 1, F.lit(REASON_SAME_NAME)).otherwise(F.col("_reason")))
    valid = F.col("reason") == REASON_VALID
    return named.select(
        "*",
        valid.alias("valid"),
        F.when(valid, name_of(F.col("_raw"))).alias("raw_stem"),
        F.when(valid, F.concat("_raw", F.lit(SIDECAR_EXT))).alias("json_file"),
    ).drop("_match", "_reason", "_raw")


def _entity(label: str, value: Column) -> Column:
    """``_<label>-<value>``, or nothing for a null or empty value."""
    return F.when(F.coalesce(value, F.lit("")) != "", F.concat(F.lit(f"_{label}-"), value)).otherwise(F.lit(""))


def rawdata_index(named: DataFrame, gradients: DataFrame) -> DataFrame:
    """Every volume of every sidecar with its raw data target and reason.

    A volume named exactly like its sidecar takes the raw stem; one with
    extra characters extends ``rec-`` with them, or gains ``rec-<extra>``
    before the suffix. Volumes whose names would fall together are refused,
    but for the one named like its sidecar. Gradient files are renamed like
    their volume. ``k`` numbers the volumes of a sidecar by file name.
    """
    own_name = F.col("volume_stem") == F.col("sidecar_stem")
    vols = gradients.select("volume", "sidecar", "extra", "bval", "bvec", own_name.alias("_own"))
    rows = named.join(vols, "sidecar", "left")
    has_rec = F.coalesce(F.col("reconstruction"), F.lit("")) != ""
    extended = F.when(
        has_rec,
        F.expr("replace(raw_stem, concat('_rec-', reconstruction), concat('_rec-', reconstruction, extra))"),
    ).otherwise(F.expr("concat(substring(raw_stem, 1, length(raw_stem) - length(suffix)), 'rec-', extra, '_', suffix)"))
    stem = F.when(F.col("_own") | (F.col("extra") == ""), F.col("raw_stem")).otherwise(extended)
    rows = rows.withColumn(
        "_raw", F.when(F.col("valid") & F.col("volume").isNotNull(), F.concat("rawdata_dir", F.lit("/"), stem))
    )
    alike = F.count(F.lit(1)).over(Window.partitionBy(F.coalesce("_raw", "volume", "sidecar")))
    k = F.row_number().over(Window.partitionBy("sidecar").orderBy("volume"))
    rows = rows.withColumns(
        {
            "_clash": F.col("_raw").isNotNull() & ~F.col("_own") & (alike > 1),
            "k": F.when(F.col("volume").isNotNull(), k).cast("long"),
        }
    )
    target = F.when(~F.col("_clash"), F.col("_raw"))
    return rows.select(
        "sidecar",
        (F.col("valid") & ~F.col("_clash")).alias("valid"),
        F.when(F.col("_clash"), F.lit(REASON_SAME_VOLUME)).otherwise(F.col("reason")).alias("reason"),
        "json_file",
        "k",
        F.col("volume").alias("source_nifti"),
        F.concat(target, F.lit(VOLUME_EXT)).alias("nifti_file"),
        F.col("bval").alias("source_bval"),
        F.when(F.col("bval").isNotNull(), F.concat(target, F.lit(".bval"))).alias("bval_file"),
        F.col("bvec").alias("source_bvec"),
        F.when(F.col("bvec").isNotNull(), F.concat(target, F.lit(".bvec"))).alias("bvec_file"),
    )
