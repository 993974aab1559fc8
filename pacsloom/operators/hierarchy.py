"""Imaging procedure hierarchy from a concept vocabulary.

The vocabulary's ``Is a`` links form a directed acyclic graph in which a
concept can be reached from the imaging root along several paths, so a
recursive walk that follows every path multiplies rows. The walk here is
breadth-first over a frontier: each level joins only the concepts found at
the previous level to their children, removes every concept already kept
(an anti-join against the levels so far) and keeps one parent per child.
Every level is checkpointed, so the plan of level k does not replay levels
1..k-1 and a lost executor recomputes at most one level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Concept id of the imaging procedure root in the standard vocabulary.
IMAGING_ROOT = 4180938

# Which children an 'Is a' edge may lead to: standard SNOMED procedures.
PROCEDURE_DOMAIN = "Procedure"
PROCEDURE_VOCABULARY = "SNOMED"
STANDARD = "S"


def procedure_edges(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Distinct ``(child, parent)`` 'Is a' edges whose child is a standard procedure."""
    kept = concept.filter(
        (F.col("domain_id") == PROCEDURE_DOMAIN)
        & (F.col("vocabulary_id") == PROCEDURE_VOCABULARY)
        & (F.col("standard_concept") == STANDARD)
    ).select(F.col("concept_id").alias("child"))
    edges = relationship.filter(F.col("relationship_id") == "Is a").select(
        F.col("concept_id_1").cast("long").alias("child"),
        F.col("concept_id_2").cast("long").alias("parent"),
    )
    return edges.join(kept, "child", "left_semi").distinct()


def concept_descendants(
    concept: DataFrame,
    relationship: DataFrame,
    root: int = IMAGING_ROOT,
    max_levels: int | None = None,
) -> DataFrame:
    """Every procedure concept below ``root``, once, at its least depth.

    Columns ``concept_id``, ``level`` (1 for children of the root) and
    ``parent_concept_id``: among the concept's parents at the previous
    level, the lowest id. The root itself is not a row. ``max_levels``
    stops the walk early; by default it runs until a level finds nothing.
    """
    spark = concept.sparkSession
    ensure_checkpoint_dir(spark)
    edges = procedure_edges(concept, relationship).checkpoint(eager=True)
    seen = spark.range(1).select(F.lit(root).cast("long").alias("concept_id"))
    frontier = seen
    levels: list[DataFrame] = []
    level = 0
    while max_levels is None or level < max_levels:
        level += 1
        reached = edges.join(frontier.withColumnRenamed("concept_id", "parent"), "parent")
        fresh = (
            reached.join(seen.withColumnRenamed("concept_id", "child"), "child", "left_anti")
            .groupBy("child")
            .agg(F.min("parent").alias("parent_concept_id"))
            .select(
                F.col("child").alias("concept_id"),
                F.lit(level).cast("long").alias("level"),
                "parent_concept_id",
            )
            .checkpoint(eager=True)
        )
        if fresh.isEmpty():
            break
        levels.append(fresh)
        frontier = fresh.select("concept_id")
        seen = seen.unionByName(frontier)
    if not levels:
        return spark.createDataFrame([], "concept_id bigint, level bigint, parent_concept_id bigint")
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out


def describe_hierarchy(tree: DataFrame, concept: DataFrame) -> DataFrame:
    """Names of each kept concept and of its parent, and its kept child count.

    A name is null when its id is not in ``concept``; ``children`` is 0 for
    leaves. Rows are sorted by level, parent and concept.
    """
    names = concept.select("concept_id", "concept_name")
    children = tree.groupBy(F.col("parent_concept_id").alias("concept_id")).agg(
        F.count(F.lit(1)).alias("children")
    )
    parents = names.select(
        F.col("concept_id").alias("parent_concept_id"), F.col("concept_name").alias("parent_name")
    )
    described = (
        tree.join(names, "concept_id", "left")
        .join(parents, "parent_concept_id", "left")
        .join(children, "concept_id", "left")
    )
    return described.select(
        "concept_id",
        "concept_name",
        "level",
        "parent_concept_id",
        "parent_name",
        F.coalesce(F.col("children"), F.lit(0)).cast("long").alias("children"),
    ).orderBy("level", "parent_concept_id", "concept_id")
