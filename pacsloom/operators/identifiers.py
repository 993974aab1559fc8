"""Patient identifiers carried by studies and their national health numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.checksums import with_nhs_check
from .graph import connected_components
from .skew import DEFAULT_HOT_ROWS, DEFAULT_MAX_HOT_KEYS, lookup_join


def expand_patient_ids(studies: DataFrame) -> DataFrame:
    """Every (study, identifier, issuer) a study carries, with its least slot.

    Slot 0 is the main PatientID with IssuerOfPatientID; slot i + 1 is item
    i of OtherPatientIDsSequence. Entries with a null ID or issuer are
    dropped, '' is kept. Duplicates keep the least slot; the aggregation
    combines map-side, so a study repeated many times costs one row per
    task before the shuffle.
    """
    main = F.array(
        F.struct(
            F.lit(0).cast("long").alias("n"),
            F.col("PatientID").alias("patient_id"),
            F.col("IssuerOfPatientID").alias("issuer"),
        )
    )
    others = F.transform(
        F.coalesce(F.col("OtherPatientIDsSequence"), F.array()),
        lambda item, i: F.struct(
            (i + 1).cast("long").alias("n"),
            item["PatientID"].alias("patient_id"),
            item["IssuerOfPatientID"].alias("issuer"),
        ),
    )
    entries = studies.select("StudyInstanceUID", F.inline(F.concat(main, others)))
    kept = entries.filter(F.col("patient_id").isNotNull() & F.col("issuer").isNotNull())
    return kept.groupBy("StudyInstanceUID", "patient_id", "issuer").agg(F.min("n").alias("n"))


def flag_nhs_numbers(ids: DataFrame) -> DataFrame:
    """Add ``valid`` and ``nhs_number`` (the digits as a bigint when valid)."""
    checked = with_nhs_check(ids, "patient_id", "issuer", "valid")
    return checked.withColumn("nhs_number", F.when(F.col("valid"), F.col("_nhs_digits").cast("long"))).drop(
        "_nhs_digits"
    )


# A national health number has ten digits, so slot * NUMBER_SPAN + number
# orders by slot first and number second within one bigint.
NUMBER_SPAN = 10_000_000_000


def nhs_number_per_study(flagged: DataFrame) -> DataFrame:
    """One number per study: the valid one in the least slot, then the smallest.

    The choice is the minimum of one packed bigint (slot, then number), a
    fixed-width aggregate that hash aggregation combines map-side, so a
    study repeated many times is reduced before the shuffle.
    """
    valid = flagged.filter(F.col("valid"))
    packed = F.col("n") * F.lit(NUMBER_SPAN) + F.col("nhs_number")
    best = valid.groupBy("StudyInstanceUID").agg(F.min(packed).alias("_b"))
    return best.select("StudyInstanceUID", F.pmod(F.col("_b"), F.lit(NUMBER_SPAN)).alias("nhs_number"))


def nhs_coverage(flagged: DataFrame) -> DataFrame:
    """Share of studies by how many valid numbers they carry (0 included)."""
    per_study = flagged.groupBy("StudyInstanceUID").agg(F.count_if(F.col("valid")).cast("long").alias("n_valid"))
    counts = per_study.groupBy("n_valid").agg(F.count(F.lit(1)).alias("studies"))
    return counts.withColumn("share", F.col("studies") / F.sum("studies").over(Window.partitionBy()))


def patient_linkage_conflicts(usable: DataFrame, per_study: DataFrame) -> DataFrame:
    """Local IDs linked to several numbers, and numbers shared by several local IDs.

    Pairs (PatientID, nhs_number) come from usable study rows joined to the
    per-study numbers; the join is on the study UID, and both sides are
    reduced to distinct keys first.
    """
    local = usable.select("StudyInstanceUID", "PatientID").distinct()
    pairs = local.join(per_study, "StudyInstanceUID").select("PatientID", "nhs_number").distinct()
    local_to_many = (
        pairs.groupBy("PatientID")
        .agg(F.count(F.lit(1)).alias("n_links"))
        .filter(F.col("n_links") >= 2)
        .select(F.lit("local_to_many").alias("kind"), F.col("PatientID").alias("value"), "n_links")
    )
    number_to_many = (
        pairs.groupBy("nhs_number")
        .agg(F.count(F.lit(1)).alias("n_links"))
        .filter(F.col("n_links") >= 2)
        .select(F.lit("number_to_many").alias("kind"), F.col("nhs_number").cast("string").alias("value"), "n_links")
    )
    return local_to_many.unionByName(number_to_many)


def patient_identity_groups(usable: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Which studies belong to one patient, over any number of shared identifiers.

    Two studies are linked when they share a PatientID (exact text) or a valid
    national health number. The groups are found among the identifiers: each
    identifier of a study is linked to the study's least one, so a patient with
    thousands of studies adds one link, and a placeholder identifier only one for
    each other identifier that occurs beside it. An identifier with over
    ``hot_rows`` studies is not looked up in one task.

    Returns a row per study: ``patient_group``, the least study UID of its group,
    and the group's distinct studies, PatientIDs and valid numbers.
    """
    numbers = flag_nhs_numbers(expand_patient_ids(usable)).filter("valid")
    carried = (
        usable.select("StudyInstanceUID", F.concat(F.lit("P"), "PatientID").alias("id"))
        .union(numbers.select("StudyInstanceUID", F.concat(F.lit("N"), F.col("nhs_number").cast("string"))))
        .distinct()
        .checkpoint()
    )
    studies = carried.groupBy("StudyInstanceUID").agg(F.min("id").alias("node")).checkpoint()
    beside = carried.join(studies, "StudyInstanceUID").select("id", "node")
    groups = connected_components(beside, hot_rows)

    # Groups are counted over identifiers, so the studies are looked up only once.
    own = studies.groupBy("node").agg(F.min("StudyInstanceUID").alias("first"), F.count(F.lit(1)).alias("n"))
    ids = carried.select(F.col("id").alias("node")).distinct().join(own, "node", "left").join(groups, "node", "left")
    ids = ids.select("node", "first", "n", F.coalesce("root", "node").alias("root")).checkpoint()
    sizes = ids.groupBy("root").agg(
        F.min("first").alias("patient_group"),
        F.sum("n").alias("n_studies"),
        F.count_if(F.col("node").startswith("P")).alias("n_patient_ids"),
        F.count_if(F.col("node").startswith("N")).alias("n_nhs_numbers"),
    )
    nodes = lookup_join(ids.filter("n > 0").select("node", "root"), sizes, "root", "inner", hot_rows)
    hot = ids.filter(F.col("n") >= hot_rows).orderBy(F.col("n").desc()).limit(DEFAULT_MAX_HOT_KEYS).select("node")
    return lookup_join(studies, nodes, "node", "inner", hot=[r[0] for r in hot.collect()]).select(
        "StudyInstanceUID", "patient_group", "n_studies", "n_patient_ids", "n_nhs_numbers"
    )
