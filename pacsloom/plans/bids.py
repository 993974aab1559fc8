"""BIDS jobs: import manifest, link actions, conversion worklist, raw data names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import bids
from ..session import ensure_checkpoint_dir, work_path
from ..sources.sinks import write_once, write_table
from ..sources.tables import read_table
from .classification import PICK_SERIES_SQL, picks
from .indexing import index_sql

# Root of the neuroimaging project tree that the listing describes.
DEFAULT_PROJECT_ROOT = "/projects/neuro"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "project_files", required=("path", "is_dir"))


def import_manifest(spark: SparkSession, folder: str, root: str = DEFAULT_PROJECT_ROOT) -> DataFrame:
    """Target project folder and link status of every valid picked file."""
    manifest = bids.import_manifest(picks(spark, folder), _listing(spark, folder), root)
    return manifest.select("dicom_filepath", "study", "series", "target", "import_status")


def link_actions(spark: SparkSession, folder: str, root: str = DEFAULT_PROJECT_ROOT) -> DataFrame:
    """mkdir and ln commands that import the picked series."""
    # Folders and links both come from the manifest; it is worked out once.
    ensure_checkpoint_dir(spark)
    manifest = bids.import_manifest(picks(spark, folder), _listing(spark, folder), root)
    todo = manifest.select("source_dir", "target", "import_status").distinct().checkpoint()
    return bids.link_actions(todo)


def conversion_worklist(spark: SparkSession, folder: str, root: str = DEFAULT_PROJECT_ROOT) -> DataFrame:
    """Imported series directories still to convert, with output names."""
    return bids.conversion_worklist(_listing(spark, folder), root)


def assign_volumes(spark: SparkSession, folder: str, root: str = DEFAULT_PROJECT_ROOT) -> DataFrame:
    """Converted volumes with the sidecar they belong to."""
    return bids.assign_volumes(_listing(spark, folder), root).select("volume", "sidecar", "extra")


def attach_gradients(spark: SparkSession, folder: str, root: str = DEFAULT_PROJECT_ROOT) -> DataFrame:
    """Diffusion gradient files beside each converted volume."""
    listing = _listing(spark, folder)
    return bids.attach_gradients(bids.assign_volumes(listing, root), listing).select("volume", "bval", "bvec")


def match_sidecars(spark: SparkSession, folder: str, root: str = DEFAULT_PROJECT_ROOT) -> DataFrame:
    """Each converted sidecar tied to the imported series it came from."""
    matched = bids.match_sidecars(_listing(spark, folder), bids.placed_picks(picks(spark, folder), root), root)
    return matched.select("sidecar", "target", "n_matches", "reason")


def bids_names(
    spark: SparkSession, folder: str, subjects: DataFrame | str, root: str = DEFAULT_PROJECT_ROOT
) -> DataFrame:
    """Raw data name and folder of each sidecar, with the reason when there is none.

    ``subjects`` gives each PatientID its subject label, or is a secret for keyed ones.
    """
    placed = bids.with_subjects(bids.placed_picks(picks(spark, folder), root), subjects)
    named = bids.bids_names(bids.match_sidecars(_listing(spark, folder), placed, root), root)
    return named.select(
        "sidecar", "subject", "session", "run", "acquisition", "contrast_enhancement", "reconstruction",
        "suffix", *bids.DESCRIPTIVE_COLUMNS, "valid", "reason", "rawdata_dir", "raw_stem", "json_file",
    )


def bids_rawdata_index(
    spark: SparkSession, folder: str, subjects: DataFrame | str, root: str = DEFAULT_PROJECT_ROOT
) -> DataFrame:
    """Every converted volume with its raw data targets and reason."""
    listing = _listing(spark, folder)
    named = bids_names(spark, folder, subjects, root)
    return bids.rawdata_index(named, bids.attach_gradients(bids.assign_volumes(listing, root), listing))


def rawdata_link_actions(
    spark: SparkSession, folder: str, subjects: DataFrame | str, root: str = DEFAULT_PROJECT_ROOT
) -> DataFrame:
    """mkdir and ln commands that build the raw data tree of the converted files."""
    ensure_checkpoint_dir(spark)
    index = bids_rawdata_index(spark, folder, subjects, root).checkpoint()
    return bids.rawdata_link_actions(index, _listing(spark, folder))


def publish_rawdata_links(
    spark: SparkSession,
    folder: str,
    subjects: DataFrame | str | None = None,
    output: str | None = None,
    root: str = DEFAULT_PROJECT_ROOT,
) -> DataFrame:
    """Publish every converted sidecar, volume and gradient file under its standard name.

    ``subjects`` gives each PatientID its subject label, or is a secret for keyed ones;
    without it, the folder above the study's is the subject. Writes under ``output``
    (by default a new folder under the checkpoint folder) the ``links``, the shell
    ``commands`` that make them, folders first, and an ``index`` of all sidecars.
    Returns the links: source, target and action.
    """
    ensure_checkpoint_dir(spark)
    output = output or work_path(spark, "rawdata")
    listing = _listing(spark, folder)
    placed = bids.placed_picks(picks(spark, folder), root)
    placed = bids.folder_subjects(placed) if subjects is None else bids.with_subjects(placed, subjects)
    labels = bids.sidecar_labels(bids.match_sidecars(listing, placed, root)).checkpoint()
    volumes = bids.attach_gradients(bids.assign_volumes(listing, root), listing)
    links = write_once(bids.publishing_links(labels, volumes, listing, root), f"{output}/links")
    bids.publishing_commands(links).orderBy("order", "target").select("command").write.text(f"{output}/commands")
    write_table(bids.publishing_index(labels, links), f"{output}/index")
    return links


# SQL stating each result, over tables registered as views under their names.

IMPORT_MANIFEST_SQL = f"""
WITH picks AS ({PICK_SERIES_SQL}),
rows AS (
    SELECT dicom_filepath,
           CASE WHEN len(string_split(dicom_filepath, '/')) >= 4 THEN string_split(dicom_filepath, '/')[-3] END AS study,
           CASE WHEN len(string_split(dicom_filepath, '/')) >= 4 THEN string_split(dicom_filepath, '/')[-2] END AS series
    FROM picks WHERE valid
),
t AS (SELECT *, '{DEFAULT_PROJECT_ROOT}/sourcedata/dicom/' || study || '/' || series AS target FROM rows)
SELECT dicom_filepath, study, series, target,
       CASE WHEN target IS NULL THEN 'invalid_path'
            WHEN target IN (SELECT path FROM project_files) THEN 'exists'
            WHEN regexp_extract(target, '^(.*)/[^/]*$', 1) IN (SELECT path FROM project_files) THEN 'to_ln'
            ELSE 'to_mkdir_ln' END AS import_status
FROM t
"""

CONVERSION_WORKLIST_SQL = f"""
WITH d AS (
    SELECT path AS dicom_dir, substr(path, {len(DEFAULT_PROJECT_ROOT) + len('/sourcedata/dicom/') + 1}) AS rest
    FROM project_files
    WHERE is_dir AND starts_with(path, '{DEFAULT_PROJECT_ROOT}/sourcedata/dicom/')
),
s AS (
    SELECT dicom_dir, split_part(rest, '/', 1) AS study, split_part(rest, '/', 2) AS series
    FROM d WHERE regexp_full_match(rest, '[^/]+/[^/]+')
)
SELECT dicom_dir, study, series, '{DEFAULT_PROJECT_ROOT}/sourcedata/nifti/' || study || '/' || series AS out_dir,
       'ses-' || study || '_run-' || series || '_%d' AS name_pattern
FROM s
WHERE '{DEFAULT_PROJECT_ROOT}/sourcedata/nifti/' || study || '/' || series NOT IN (SELECT path FROM project_files)
"""

_FILES = f"""files AS (
    SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, regexp_extract(path, '[^/]*$', 0) AS name
    FROM project_files WHERE NOT is_dir AND starts_with(path, '{DEFAULT_PROJECT_ROOT}/sourcedata/nifti/')
),
sidecars AS (SELECT path AS sidecar, dir, substr(name, 1, length(name) - 5) AS s_stem FROM files
             WHERE ends_with(name, '.json')),
volumes AS (SELECT path AS volume, dir, substr(name, 1, length(name) - 7) AS v_stem FROM files
            WHERE ends_with(name, '.nii.gz')),
assigned AS (
    SELECT volume, arg_max(sidecar, length(s_stem)) AS sidecar,
           regexp_replace(substr(any_value(v_stem), max(length(s_stem)) + 1), '[^a-zA-Z0-9]', '', 'g') AS extra,
           any_value(v.dir) AS dir, any_value(v_stem) AS v_stem
    FROM volumes v JOIN sidecars s ON v.dir = s.dir AND starts_with(v_stem, s_stem)
    GROUP BY volume
)"""

ASSIGN_VOLUMES_SQL = f"""
WITH {_FILES}
SELECT volume, sidecar, extra FROM assigned
"""

ATTACH_GRADIENTS_SQL = f"""
WITH {_FILES}
SELECT volume,
       CASE WHEN dir || '/' || v_stem || '.bval' IN (SELECT path FROM project_files WHERE NOT is_dir)
            THEN dir || '/' || v_stem || '.bval' END AS bval,
       CASE WHEN dir || '/' || v_stem || '.bvec' IN (SELECT path FROM project_files WHERE NOT is_dir)
            THEN dir || '/' || v_stem || '.bvec' END AS bvec
FROM assigned
"""

MATCH_SIDECARS_SQL = f"""
WITH manifest AS ({IMPORT_MANIFEST_SQL}),
uids AS ({index_sql(("SeriesInstanceUID",), "header_elements")}),
per_target AS (
    SELECT m.target, count(DISTINCT u.SeriesInstanceUID) AS n
    FROM manifest m JOIN uids u USING (dicom_filepath) GROUP BY m.target
),
sidecars AS (
    SELECT path AS sidecar,
           replace(regexp_extract(path, '^(.*)/[^/]*$', 1), '/sourcedata/nifti/', '/sourcedata/dicom/') AS target
    FROM project_files
    WHERE NOT is_dir AND starts_with(path, '{DEFAULT_PROJECT_ROOT}/sourcedata/nifti/') AND ends_with(path, '.json')
)
SELECT s.sidecar, s.target, CAST(coalesce(p.n, 0) AS BIGINT) AS n_matches,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'Not in DICOM index.'
            WHEN p.n > 1 THEN 'Multiple matches in DICOM index.'
            ELSE 'valid' END AS reason
FROM sidecars s LEFT JOIN per_target p USING (target)
"""


def _shell_quote_sql(expr: str) -> str:
    """Single-quoted shell word in SQL; an embedded quote becomes '\\''."""
    quote = "''''"
    escaped = "'''\\'''''"
    return f"({quote} || replace({expr}, {quote}, {escaped}) || {quote})"


LINK_ACTIONS_SQL = f"""
WITH manifest AS ({IMPORT_MANIFEST_SQL}),
todo AS (
    SELECT regexp_extract(dicom_filepath, '^(.*)/[^/]*$', 1) AS source, target, import_status
    FROM manifest WHERE import_status IN ('to_ln', 'to_mkdir_ln')
),
mkdirs AS (
    SELECT DISTINCT regexp_extract(target, '^(.*)/[^/]*$', 1) AS target FROM todo WHERE import_status = 'to_mkdir_ln'
),
links AS (SELECT DISTINCT source, target FROM todo),
per_target AS (SELECT target, count(*) AS n FROM links GROUP BY target)
SELECT 1 AS "order", 'mkdir' AS action, CAST(NULL AS VARCHAR) AS source, target,
       'mkdir -p ' || {_shell_quote_sql('target')} AS command, false AS duplicate_target
FROM mkdirs
UNION ALL
SELECT 2, 'ln', l.source, l.target,
       'ln -s ' || {_shell_quote_sql('l.source')} || ' ' || {_shell_quote_sql('l.target')}, p.n > 1
FROM links l JOIN per_target p USING (target)
"""


def _sql_text(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _alnum_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '[^a-zA-Z0-9]', '', 'g')"


BIDS_NAMES_SQL = f"""
WITH matched AS ({MATCH_SIDECARS_SQL}),
manifest AS ({IMPORT_MANIFEST_SQL}),
picks AS ({PICK_SERIES_SQL}),
idx AS ({index_sql(("PatientID", *bids.DESCRIPTIVE_COLUMNS), "header_elements")}),
labels AS (
    SELECT m.target, p.suffix, p.reconstruction, p.contrast_enhancement, i.*
    FROM manifest m JOIN picks p USING (dicom_filepath) JOIN idx i USING (dicom_filepath)
    QUALIFY row_number() OVER (PARTITION BY m.target ORDER BY m.dicom_filepath) = 1
),
parts AS (
    SELECT x.sidecar, x.reason AS match_reason, f.* EXCLUDE (target),
           regexp_extract(regexp_extract(x.sidecar, '^(.*)/[^/]*$', 1), '([^/]*)/[^/]*$', 1) AS study_dir,
           regexp_extract(regexp_extract(x.sidecar, '^(.*)/[^/]*$', 1), '([^/]*)$', 1) AS series_dir,
           regexp_replace(regexp_extract(x.sidecar, '([^/]*)$', 1), '[.]json$', '') AS stem
    FROM matched x LEFT JOIN labels f ON x.target = f.target AND x.n_matches = 1
),
acq AS (
    SELECT *, 'ses-' || study_dir || '_run-' || series_dir AS start,
           CASE WHEN stem = start THEN ''
                WHEN starts_with(stem, start || '_') THEN substr(stem, length(start) + 2) END AS acquisition
    FROM parts
),
labelled AS (
    SELECT *,
           sha256(PatientID) AS subject, {_alnum_sql('study_dir')} AS session, {_alnum_sql('series_dir')} AS run,
           CASE WHEN match_reason <> 'valid' THEN match_reason
                WHEN PatientID IS NULL THEN '{bids.REASON_NO_SUBJECT}'
                WHEN acquisition IS NULL THEN '{bids.REASON_BAD_NAME}'
                WHEN coalesce(suffix, '') = '' THEN '{bids.REASON_NO_SUFFIX}'
                WHEN suffix = 'unknown' THEN {_sql_text(bids.REASON_UNKNOWN_SUFFIX)}
                ELSE 'valid' END AS own_reason
    FROM acq
),
built AS (
    SELECT *,
           'sub-' || subject || '_ses-' || session || '_run-' || run
             || CASE WHEN {_alnum_sql('acquisition')} <> '' THEN '_acq-' || {_alnum_sql('acquisition')} ELSE '' END
             || CASE WHEN coalesce(contrast_enhancement, '') <> '' THEN '_ce-' || contrast_enhancement ELSE '' END
             || CASE WHEN coalesce(reconstruction, '') <> '' THEN '_rec-' || reconstruction ELSE '' END
             || '_' || suffix AS name,
           '{DEFAULT_PROJECT_ROOT}/rawdata/sub-' || subject || '/ses-' || session || '/anat' AS rawdata_dir
    FROM labelled
),
checked AS (
    SELECT *,
           CASE WHEN own_reason = 'valid' AND count(*) FILTER (WHERE own_reason = 'valid')
                                              OVER (PARTITION BY rawdata_dir, name) > 1
                THEN '{bids.REASON_SAME_NAME}' ELSE own_reason END AS reason
    FROM built
)
SELECT sidecar, subject, session, run, acquisition, contrast_enhancement, reconstruction, suffix,
       {", ".join(bids.DESCRIPTIVE_COLUMNS)},
       reason = 'valid' AS valid, reason, rawdata_dir,
       CASE WHEN reason = 'valid' THEN name END AS raw_stem,
       CASE WHEN reason = 'valid' THEN rawdata_dir || '/' || name || '.json' END AS json_file
FROM checked
"""

PUBLISH_RAWDATA_LINKS_SQL = f"""
WITH matched AS ({MATCH_SIDECARS_SQL}),
manifest AS ({IMPORT_MANIFEST_SQL}),
picks AS ({PICK_SERIES_SQL}),
first_files AS (
    SELECT m.target, string_split(min(m.dicom_filepath), '/')[-4] AS subject,
           arg_min(p.suffix, m.dicom_filepath) AS suffix,
           coalesce(arg_min(p.reconstruction, m.dicom_filepath), '') AS rec,
           coalesce(arg_min(p.contrast_enhancement, m.dicom_filepath), '') AS ce
    FROM manifest m JOIN picks p USING (dicom_filepath) GROUP BY m.target
),
{_FILES},
valid AS (
    SELECT sidecar, f.*, string_split(sidecar, '/')[-3] AS study, string_split(sidecar, '/')[-2] AS series,
           regexp_extract(sidecar, '([^/]*)[.]json$', 1) AS stem, 'ses-' || study || '_run-' || series AS start
    FROM matched JOIN first_files f USING (target)
    WHERE reason = 'valid' AND (stem = start OR starts_with(stem, start || '_'))
),
beside AS (
    SELECT a.sidecar, a.extra, left(a.volume, length(a.volume) - 7) || e.ending AS source, e.ending
    FROM assigned a, (VALUES ('.nii.gz'), ('.bval'), ('.bvec')) e(ending)
    WHERE source IN (SELECT path FROM project_files WHERE NOT is_dir)
    UNION ALL
    SELECT sidecar, '', sidecar, '.json' FROM sidecars
),
links AS (
    SELECT DISTINCT source,
           '{DEFAULT_PROJECT_ROOT}/rawdata/sub-' || subject || '/ses-' || {_alnum_sql('study')} || '/anat' AS dir,
           dir || '/sub-' || subject || '_ses-' || {_alnum_sql('study')} || '_run-' || {_alnum_sql('series')}
             || coalesce('_acq-' || nullif({_alnum_sql('substr(stem, length(start) + 1)')}, ''), '')
             || coalesce('_ce-' || nullif(ce, ''), '') || coalesce('_rec-' || nullif(rec || extra, ''), '')
             || '_' || suffix || ending AS target
    FROM beside JOIN valid USING (sidecar)
)
SELECT source, target,
       CASE WHEN count(*) OVER (PARTITION BY target) > 1 THEN 'conflict'
            WHEN target IN (SELECT path FROM project_files) THEN 'exists'
            WHEN dir IN (SELECT path FROM project_files) THEN 'ln'
            ELSE 'mkdir_ln' END AS action
FROM links
"""

BIDS_RAWDATA_INDEX_SQL = f"""
WITH named AS ({BIDS_NAMES_SQL}),
{_FILES},
gradients AS ({ATTACH_GRADIENTS_SQL}),
joined AS (
    SELECT n.*, a.volume, a.extra, g.bval, g.bvec,
           regexp_replace(a.volume, '[.]nii[.]gz$', '') = regexp_replace(n.sidecar, '[.]json$', '') AS own
    FROM named n LEFT JOIN assigned a USING (sidecar) LEFT JOIN gradients g USING (volume)
),
stems AS (
    SELECT *,
           rawdata_dir || '/' ||
           CASE WHEN own OR extra = '' THEN raw_stem
                WHEN coalesce(reconstruction, '') <> ''
                    THEN replace(raw_stem, '_rec-' || reconstruction, '_rec-' || reconstruction || extra)
                ELSE substr(raw_stem, 1, length(raw_stem) - length(suffix)) || 'rec-' || extra || '_' || suffix
           END AS whole
    FROM joined
),
checked AS (
    SELECT *, whole IS NOT NULL AND NOT own AND count(*) OVER (PARTITION BY whole) > 1 AS clash FROM stems
)
SELECT sidecar, valid AND NOT clash AS valid,
       CASE WHEN clash THEN '{bids.REASON_SAME_VOLUME}' ELSE reason END AS reason, json_file,
       CASE WHEN volume IS NOT NULL
            THEN CAST(row_number() OVER (PARTITION BY sidecar ORDER BY volume) AS BIGINT) END AS k,
       volume AS source_nifti,
       CASE WHEN NOT clash THEN whole || '.nii.gz' END AS nifti_file,
       bval AS source_bval,
       CASE WHEN NOT clash AND bval IS NOT NULL THEN whole || '.bval' END AS bval_file,
       bvec AS source_bvec,
       CASE WHEN NOT clash AND bvec IS NOT NULL THEN whole || '.bvec' END AS bvec_file
FROM checked
"""
