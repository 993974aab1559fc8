"""Ordered regular-expression rules that label series, and cohort picking.

A rule reads one column and, where its pattern is found (case-insensitive
search, null never matches), writes values to one or more entity columns.
Rules apply in order and the last matching rule wins per entity. Each
entity becomes one ``when`` chain evaluated inside a single projection;
a new projection starts only when a rule reads an entity an earlier rule
writes.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Case-insensitive, Unicode-aware matching, as in Python's re.IGNORECASE.
REGEX_FLAGS = "(?iU)"

# A contrast agent or route that is not blank and not 'NONE'.
CONTRAST_GIVEN = r"(?s)\A(?!\s*\z|NONE\z).+"

Rule = tuple[str, str, tuple[tuple[str, str], ...]]

# Default rules for MR series, in order: (column, pattern, writes).
DEFAULT_RULES: tuple[Rule, ...] = (
    ("SeriesDescription", r"t1", (("suffix", "T1w"),)),
    ("SeriesDescription", r"mp-?rage", (("suffix", "T1w"), ("acquisition", "MPRAGE"))),
    ("SeriesDescription", r"t1map", (("suffix", "T1map"),)),
    ("SeriesDescription", r"t2", (("suffix", "T2w"),)),
    ("SeriesDescription", r"t2\*", (("suffix", "T2star"),)),
    ("SeriesDescription", r"flair|dark", (("suffix", "FLAIR"),)),
    ("SeriesDescription", r"t2.*tirm", (("suffix", "FLAIR"), ("acquisition", "TIRM"))),
    ("SeriesDescription", r"pd", (("suffix", "PD"),)),
    ("SeriesDescription", r"pd.*t2", (("suffix", "PDT2"),)),
    ("SeriesDescription", r"angio", (("suffix", "angio"),)),
    ("AngioFlag", r"Y", (("suffix", "angio"),)),
    ("ContrastBolusAgent", CONTRAST_GIVEN, (("contrast_enhancement", "yes"),)),
    ("SeriesDescription", r"dwi|dti|diff|resolve|trace", (("suffix", "dwi"),)),
    ("SeriesDescription", r"tracew", (("suffix", "dwi"), ("reconstruction", "TRACEW"))),
    ("DiffusionWeighted", r"True", (("suffix", "dwi"),)),
    ("SeriesDescription", r"adc|apparent|average.dc", (("suffix", "dwi"), ("reconstruction", "ADC"))),
    ("SeriesDescription", r"fractional", (("suffix", "dwi"), ("reconstruction", "FA"))),
)

# Rules used when picking series for conversion, in order.
PICK_RULES: tuple[Rule, ...] = (
    ("SeriesDescription", r"t1", (("suffix", "T1w"),)),
    ("SeriesDescription", r"t1map", (("suffix", "T1map"),)),
    ("SeriesDescription", r"flair|dark", (("suffix", "FLAIR"),)),
    ("SeriesDescription", r"t2.*tirm", (("suffix", "FLAIR"),)),
    ("SeriesDescription", r"dwi|dti|diff|resolve|trace", (("suffix", "dwi"),)),
    ("diffusion_weighted", r"True", (("suffix", "dwi"),)),
    ("SeriesDescription", r"tracew", (("suffix", "dwi"), ("reconstruction", "TRACEW"))),
    ("SeriesDescription", r"adc|apparent|average.dc", (("suffix", "dwi"), ("reconstruction", "ADC"))),
    ("SeriesDescription", r"fractional", (("suffix", "dwi"), ("reconstruction", "FA"))),
    ("ContrastBolusAgent", CONTRAST_GIVEN, (("contrast_enhancement", "yes"),)),
    ("ContrastBolusRoute", CONTRAST_GIVEN, (("contrast_enhancement", "yes"),)),
)

# Suffixes a picked series may have.
PICKED_SUFFIXES = ("T1w", "FLAIR", "dwi")


def rule_match(column: Column, pattern: str) -> Column:
    """True where the pattern is found in the column's text; null is false."""
    return F.coalesce(column.cast("string").rlike(REGEX_FLAGS + pattern), F.lit(False))


def _entities(rules: Sequence[Rule]) -> list[str]:
    return list(dict.fromkeys(e for _, _, writes in rules for e, _ in writes))


def apply_rules(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add entity columns written by ``rules``; blank ``suffix`` becomes 'unknown'.

    New entities start as ''; existing ones keep their values where no rule
    matches. A rule on an absent column is skipped with a warning.
    """
    out = df
    for entity in _entities(rules):
        if entity not in out.columns:
            out = out.withColumn(entity, F.lit(""))
    stage: list[tuple[Column, tuple[tuple[str, str], ...]]] = []
    written: set[str] = set()

    def flush(frame: DataFrame) -> DataFrame:
        if not stage:
            return frame
        chains: dict[str, Column] = {}
        for entity in _entities([("", "", w) for _, w in stage]):
            chain = None
            for match, writes in reversed(stage):
                for e, v in writes:
                    if e == entity:
                        chain = F.when(match, F.lit(v)) if chain is None else chain.when(match, F.lit(v))
            chains[entity] = chain.otherwise(F.col(entity))
        return frame.withColumns(chains)

    for column, pattern, writes in rules:
        if column not in out.columns:
            warnings.warn(f"rule column not found, rule skipped: {column}", stacklevel=2)
            continue
        if column in written:
            out = flush(out)
            stage, written = [], set()
        stage.append((rule_match(F.col(column), pattern), writes))
        written.update(e for e, _ in writes)
    out = flush(out)
    if "suffix" in out.columns:
        out = out.withColumn(
            "suffix", F.when(F.coalesce(F.col("suffix"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("suffix"))
        )
    else:
        out = out.withColumn("suffix", F.lit("unknown"))
    return out


def rule_hits(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows each rule matched (1-based rule number), 0 for skipped rules.

    A match counts even when a later rule overwrites the value. All counts
    come from one aggregation.
    """
    aggs = []
    for i, (column, pattern, _) in enumerate(rules):
        hit = rule_match(F.col(column), pattern) if column in df.columns else F.lit(False)
        aggs.append(F.count_if(hit).cast("long").alias(f"r{i + 1}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(i + 1).cast("long").alias("rule"), F.col(f"r{i + 1}").alias("hits")) for i in range(len(rules))]
    )
    return counts.select(F.inline(rows))


def exclude(df: DataFrame, checks: Sequence[tuple[Column, str]], valid_reason: str = "Valid") -> DataFrame:
    """Flag rows with the first failing check; every row is kept.

    ``checks`` are (failure predicate, reason) in order. Rows already
    invalid keep their first reason.
    """
    out = df
    if "valid" not in out.columns:
        out = out.withColumn("valid", F.lit(True)).withColumn("reason", F.lit(valid_reason))
    for failed, reason in checks:
        hit = F.col("valid") & F.coalesce(failed, F.lit(False))
        out = out.withColumn("reason", F.when(hit, F.lit(reason)).otherwise(F.col("reason"))).withColumn(
            "valid", F.col("valid") & ~hit
        )
    return out


def pick_series(index: DataFrame) -> DataFrame:
    """MR series fit for conversion, with scan labels and a reason per file.

    Checks in order, first failure wins: not MR (null too), no series
    description; then the picking rules run on every row; then a still valid
    row whose suffix is not T1w, FLAIR or dwi fails.
    """
    required = ("Modality", "SeriesDescription", "DiffusionBValue")
    missing = [c for c in required if c not in index.columns]
    if missing:
        raise ValueError(f"index lacks required columns: {', '.join(missing)}")
    rows = index.drop(*[c for c in ("warnings", "error") if c in index.columns])
    checked = exclude(
        rows,
        [
            (~F.col("Modality").eqNullSafe(F.lit("MR")), "Not MR"),
            (F.col("SeriesDescription").isNull(), "No SeriesDescription"),
        ],
    )
    b = F.col("DiffusionBValue")
    checked = checked.withColumn("diffusion_weighted", F.coalesce(~F.isnan(b) & (b > 0), F.lit(False)))
    labelled = apply_rules(checked, PICK_RULES)
    return exclude(labelled, [(~F.col("suffix").isin(*PICKED_SUFFIXES), "Not T1, FLAIR, or DWI")])


def reason_counts(picks: DataFrame) -> DataFrame:
    """Files per pick reason."""
    return picks.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
