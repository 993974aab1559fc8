"""BIDS manifests on a small project tree built here: import status, link
actions with duplicate targets, sidecar matching, names and volumes."""

from __future__ import annotations

import pytest

from pacsloom.operators import bids
from pacsloom.plans import bids as jobs

ROOT = "/p"
PICKS = "dicom_filepath string, valid boolean, SeriesInstanceUID string, PatientID string, suffix string, reconstruction string, contrast_enhancement string"


@pytest.fixture(scope="module")
def tree(spark):
    picks = spark.createDataFrame(
        [
            ("/mnt/s/pat/x-1/0002/IM1.dcm", True, "1.1", "01", "T1w", "", ""),
            ("/mnt/s/pat/x-1/0002/IM2.dcm", True, "1.1", "01", "T1w", "", ""),
            ("/mnt/s/pat/y/0003/IM1.dcm", True, "2.1", "02", "dwi", "ADC", ""),
            ("/mnt/s/other/y/0003/IM9.dcm", True, "2.2", "02", "dwi", "ADC", ""),
            ("/mnt/s/pat/z/0004/IM1.dcm", False, "3.1", "03", "unknown", "", ""),
            ("short/IM1.dcm", True, "4.1", "04", "T1w", "", ""),
        ],
        PICKS,
    )
    nifti = f"{ROOT}/sourcedata/nifti"
    listing = spark.createDataFrame(
        [
            (f"{ROOT}/sourcedata/dicom", True),
            (f"{ROOT}/sourcedata/dicom/x-1", True),
            (f"{nifti}/x-1/0002", True),
            (f"{nifti}/x-1/0002/ses-x-1_run-0002_t1_se.json", False),
            (f"{nifti}/x-1/0002/ses-x-1_run-0002_t1_se.nii.gz", False),
            (f"{nifti}/x-1/0002/ses-x-1_run-0002_t1_se_ROI1.nii.gz", False),
            (f"{nifti}/y/0003/ses-y_run-0003.json", False),
            (f"{nifti}/y/0003/ses-y_run-0003.nii.gz", False),
            (f"{nifti}/y/0003/ses-y_run-0003.bval", False),
            (f"{nifti}/q/0009/other.json", False),
        ],
        "path string, is_dir boolean",
    )
    manifest = bids.import_manifest(picks, listing, ROOT)
    return picks, listing, manifest


def test_import_status_per_valid_file(tree):
    _, _, manifest = tree
    got = {r.dicom_filepath: (r.target, r.import_status) for r in manifest.collect()}
    assert got == {
        "/mnt/s/pat/x-1/0002/IM1.dcm": (f"{ROOT}/sourcedata/dicom/x-1/0002", "to_ln"),
        "/mnt/s/pat/x-1/0002/IM2.dcm": (f"{ROOT}/sourcedata/dicom/x-1/0002", "to_ln"),
        "/mnt/s/pat/y/0003/IM1.dcm": (f"{ROOT}/sourcedata/dicom/y/0003", "to_mkdir_ln"),
        "/mnt/s/other/y/0003/IM9.dcm": (f"{ROOT}/sourcedata/dicom/y/0003", "to_mkdir_ln"),
        "short/IM1.dcm": (None, "invalid_path"),
    }


def test_link_actions_flag_two_sources_for_one_target(tree):
    _, _, manifest = tree
    got = sorted((r.action, r.source, r.target, r.duplicate_target) for r in bids.link_actions(manifest).collect())
    assert got == [
        ("ln", "/mnt/s/other/y/0003", f"{ROOT}/sourcedata/dicom/y/0003", True),
        ("ln", "/mnt/s/pat/x-1/0002", f"{ROOT}/sourcedata/dicom/x-1/0002", False),
        ("ln", "/mnt/s/pat/y/0003", f"{ROOT}/sourcedata/dicom/y/0003", True),
        ("mkdir", None, f"{ROOT}/sourcedata/dicom/y", False),
    ]
    command = [r.command for r in bids.link_actions(manifest).collect() if r.action == "mkdir"][0]
    assert command == f"mkdir -p '{ROOT}/sourcedata/dicom/y'"


def test_sidecars_match_exactly_one_series(tree):
    picks, listing, manifest = tree
    matched = bids.match_sidecars(listing, bids.placed_picks(picks, ROOT), ROOT)
    got = {r.sidecar.rsplit("/", 1)[-1]: (r.n_matches, r.reason) for r in matched.collect()}
    assert got == {
        "ses-x-1_run-0002_t1_se.json": (1, bids.REASON_VALID),
        "ses-y_run-0003.json": (2, bids.REASON_MULTIPLE),
        "other.json": (0, bids.REASON_NOT_INDEXED),
    }


def test_names_and_volumes(tree):
    picks, listing, manifest = tree
    subjects = picks.select("PatientID", "PatientID").distinct().toDF("PatientID", "subject")
    placed = bids.with_subjects(bids.placed_picks(picks, ROOT), subjects)
    named = bids.bids_names(bids.match_sidecars(listing, placed, ROOT), ROOT)
    x = [r for r in named.collect() if "x-1" in r.sidecar][0]
    assert (x.subject, x.session, x.run, x.acquisition) == ("01", "x1", "0002", "t1_se")
    assert x.raw_stem == "sub-01_ses-x1_run-0002_acq-t1se_T1w"
    assert x.rawdata_dir == f"{ROOT}/rawdata/sub-01/ses-x1/anat"
    assert x.json_file == f"{ROOT}/rawdata/sub-01/ses-x1/anat/sub-01_ses-x1_run-0002_acq-t1se_T1w.json"

    volumes = bids.attach_gradients(bids.assign_volumes(listing, ROOT), listing)
    index = bids.rawdata_index(named, volumes)
    got = sorted(
        (r.source_nifti.rsplit("/", 1)[-1], r.k, r.nifti_file, r.bval_file)
        for r in index.collect()
        if r.source_nifti is not None
    )
    anat = f"{ROOT}/rawdata/sub-01/ses-x1/anat"
    assert got == [
        ("ses-x-1_run-0002_t1_se.nii.gz", 1, f"{anat}/sub-01_ses-x1_run-0002_acq-t1se_T1w.nii.gz", None),
        ("ses-x-1_run-0002_t1_se_ROI1.nii.gz", 2, f"{anat}/sub-01_ses-x1_run-0002_acq-t1se_rec-ROI1_T1w.nii.gz", None),
        ("ses-y_run-0003.nii.gz", 1, None, None),
    ]


def test_volume_belongs_to_longest_prefix_sidecar(spark):
    nifti = f"{ROOT}/sourcedata/nifti/s/1"
    listing = spark.createDataFrame(
        [(f"{nifti}/f.json", False), (f"{nifti}/f_1.json", False), (f"{nifti}/f_1_ROI1.nii.gz", False), (f"{nifti}/g.nii.gz", False)],
        "path string, is_dir boolean",
    )
    got = {r.volume.rsplit("/", 1)[-1]: (r.sidecar.rsplit("/", 1)[-1], r.extra) for r in bids.assign_volumes(listing, ROOT).collect()}
    assert got == {"f_1_ROI1.nii.gz": ("f_1.json", "ROI1")}


def test_names_that_would_fall_together_are_refused(spark):
    picks = spark.createDataFrame(
        [
            ("/m/s-1/1/a.dcm", True, "1", "A-1", "T1w", "", ""),
            ("/m/s1/1/a.dcm", True, "2", "A-1", "T1w", "", ""),
            ("/m/t/1/a.dcm", True, "3", None, "T1w", "", ""),
            ("/m/u/1/a.dcm", True, "4", "A1", "T1w", "", ""),
        ],
        PICKS,
    )
    nifti = f"{ROOT}/sourcedata/nifti"
    names = [f"{d}/1/ses-{d}_run-1" for d in ("s-1", "s1", "t", "u")]
    files = [f"{n}.json" for n in names] + [f"{names[3]}{x}.nii.gz" for x in ("", "_", "_a1", "_a_1", "_b")]
    files += [f"{names[3]}_b.bval"]
    listing = spark.createDataFrame([(f"{nifti}/{f}", False) for f in files], "path string, is_dir boolean")
    placed = bids.with_subjects(bids.placed_picks(picks, ROOT), "a secret made up for the test")
    named = bids.bids_names(bids.match_sidecars(listing, placed, ROOT), ROOT).checkpoint()
    rows = {r.sidecar.split("/")[-3]: r for r in named.collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        "s-1": bids.REASON_SAME_NAME,
        "s1": bids.REASON_SAME_NAME,
        "t": bids.REASON_NO_SUBJECT,
        "u": bids.REASON_VALID,
    }
    assert rows["u"].subject not in (None, rows["s1"].subject) and "A1" not in rows["u"].json_file

    index = bids.rawdata_index(named, bids.attach_gradients(bids.assign_volumes(listing, ROOT), listing)).checkpoint()
    got = {r.source_nifti.split("run-1")[-1]: r.reason for r in index.collect() if r.source_nifti}
    assert got == {
        ".nii.gz": bids.REASON_VALID,
        "_.nii.gz": bids.REASON_SAME_VOLUME,
        "_a1.nii.gz": bids.REASON_SAME_VOLUME,
        "_a_1.nii.gz": bids.REASON_SAME_VOLUME,
        "_b.nii.gz": bids.REASON_VALID,
    }

    actions = bids.rawdata_link_actions(index, listing).collect()
    assert [r.target for r in actions if r.action == "mkdir"] == [rows["u"].rawdata_dir]
    ends = sorted(r.target.removeprefix(rows["u"].rawdata_dir).split("run-1")[-1] for r in actions if r.action == "ln")
    assert ends == ["_T1w.json", "_T1w.nii.gz", "_rec-b_T1w.bval", "_rec-b_T1w.nii.gz"]
    assert not any(r.duplicate_target for r in actions)


def test_registered_chain_reads_the_headers_once(spark, sf0001):
    subjects = spark.createDataFrame([("P", "1")], "PatientID string, subject string")
    plan = jobs.bids_rawdata_index(spark, sf0001, subjects)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "header_elements" in line]
    assert len(scans) == 1


def test_subjects_need_a_table_or_a_secret(spark, sf0001):
    with pytest.raises(ValueError, match="secret"):
        jobs.bids_names(spark, sf0001, "")
    with pytest.raises(TypeError):
        jobs.bids_names(spark, sf0001)


def test_published_files_have_one_link_each(spark, tmp_path):
    picks = spark.createDataFrame(
        [(f"/m/{p}/{s}/1/a.dcm", True, s, "x", "T1w", rec, "") for p, s, rec in
         [("A-1", "s-1", ""), ("A-1", "s1", ""), ("B", "t", "ADC"), ("C", "u", "")]],
        PICKS,
    )
    nifti = f"{ROOT}/sourcedata/nifti"
    anat = f"{ROOT}/rawdata/sub-{{}}/ses-{{}}/anat/sub-{{}}_ses-{{}}_run-1"
    files = [f"{s}/1/ses-{s}_run-1.json" for s in ("s-1", "s1", "t", "u")]
    files += ["t/1/ses-t_run-1_i'm.nii.gz", "t/1/ses-t_run-1_i'm.bval", "u/1/wrong.json", "v/1/ses-v_run-1.json"]
    there = anat.format("C", "u", "C", "u") + "_T1w.json"
    listing = spark.createDataFrame([(f"{nifti}/{f}", False) for f in files] + [(there, False)], "path string, is_dir boolean")
    placed = bids.folder_subjects(bids.placed_picks(picks, ROOT))
    labels = bids.sidecar_labels(bids.match_sidecars(listing, placed, ROOT)).checkpoint()
    volumes = bids.attach_gradients(bids.assign_volumes(listing, ROOT), listing)
    links = bids.publishing_links(labels, volumes, listing, ROOT).checkpoint()
    same, t = anat.format("A-1", "s1", "A-1", "s1") + "_T1w.json", anat.format("B", "t", "B", "t")
    assert {r.source.removeprefix(f"{nifti}/"): (r.target, r.action) for r in links.collect()} == {
        files[0]: (same, "conflict"),
        files[1]: (same, "conflict"),
        files[2]: (f"{t}_rec-ADC_T1w.json", "mkdir_ln"),
        files[3]: (there, "exists"),
        files[4]: (f"{t}_rec-ADCim_T1w.nii.gz", "mkdir_ln"),
        files[5]: (f"{t}_rec-ADCim_T1w.bval", "mkdir_ln"),
    }
    commands = [r.command for r in bids.publishing_commands(links).orderBy("order", "target").collect()]
    assert commands[0] == f"mkdir -p '{ROOT}/rawdata/sub-B/ses-t/anat'" and len(commands) == 4
    assert sum("ses-t_run-1_i'\\''m" in c for c in commands) == 2
    reasons = {r.sidecar.removeprefix(f"{nifti}/"): r.reason for r in bids.publishing_index(labels, links).collect()}
    assert reasons == {
        files[0]: bids.REASON_SAME_NAME, files[1]: bids.REASON_SAME_NAME, files[2]: bids.REASON_VALID,
        files[3]: bids.REASON_VALID, files[6]: bids.REASON_BAD_NAME, files[7]: bids.REASON_NOT_INDEXED,
    }


def test_publishing_matches_sql_and_writes_its_commands(spark, odd_folder, tmp_path, compare_with_sql):
    links = jobs.publish_rawdata_links(spark, odd_folder, output=str(tmp_path / "raw"))
    compare_with_sql(links, odd_folder, jobs.PUBLISH_RAWDATA_LINKS_SQL)
    commands = [r.value for r in spark.read.text(str(tmp_path / "raw" / "commands")).collect()]
    assert sum(c.startswith("ln -s ") for c in commands) == links.filter("action like '%ln'").count()
    assert (tmp_path / "raw" / "index.csv").exists()
