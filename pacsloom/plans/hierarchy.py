"""Imaging procedure hierarchy jobs over the concept vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import hierarchy as hy
from ..sources.tables import read_table

_CONCEPT_COLUMNS = ("concept_id", "concept_name", "domain_id", "vocabulary_id", "standard_concept")
_RELATIONSHIP_COLUMNS = ("concept_id_1", "concept_id_2", "relationship_id")


def _vocabulary(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    concept = read_table(spark, folder, "concept", _CONCEPT_COLUMNS)
    relationship = read_table(spark, folder, "concept_relationship", _RELATIONSHIP_COLUMNS)
    return concept, relationship


def imaging_procedure_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Standard procedure concepts below the imaging root, each once at its least depth."""
    concept, relationship = _vocabulary(spark, folder)
    return hy.concept_descendants(concept, relationship)


def describe_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """The imaging procedure tree with concept and parent names and child counts."""
    concept, relationship = _vocabulary(spark, folder)
    return hy.describe_hierarchy(hy.concept_descendants(concept, relationship), concept)


# SQL stating each result, over tables registered as views under their names. The
# recursion walks distinct (concept, depth) pairs; the depth guard only
# stops a cyclic graph, since no simple path is longer than the node count.

_TREE_CTES = f"""kept AS (
    SELECT concept_id FROM concept
    WHERE domain_id = 'Procedure' AND vocabulary_id = 'SNOMED' AND standard_concept = 'S'
),
edges AS (
    SELECT DISTINCT CAST(concept_id_1 AS BIGINT) AS child, CAST(concept_id_2 AS BIGINT) AS parent
    FROM concept_relationship
    WHERE relationship_id = 'Is a' AND concept_id_1 IN (SELECT concept_id FROM kept)
),
reach(node, depth) AS (
    SELECT CAST({hy.IMAGING_ROOT} AS BIGINT), 0
    UNION
    SELECT e.child, r.depth + 1 FROM reach r JOIN edges e ON e.parent = r.node
    WHERE r.depth <= (SELECT count(*) FROM kept)
),
lv AS (SELECT node, min(depth) AS level FROM reach GROUP BY node),
tree AS (
    SELECT c.node AS concept_id, CAST(c.level AS BIGINT) AS level, min(e.parent) AS parent_concept_id
    FROM lv c JOIN edges e ON e.child = c.node JOIN lv p ON p.node = e.parent AND p.level = c.level - 1
    WHERE c.level > 0
    GROUP BY c.node, c.level
)"""

IMAGING_PROCEDURE_HIERARCHY_SQL = f"""
WITH RECURSIVE {_TREE_CTES}
SELECT concept_id, level, parent_concept_id FROM tree
"""

DESCRIBE_HIERARCHY_SQL = f"""
WITH RECURSIVE {_TREE_CTES}
SELECT t.concept_id, c.concept_name, t.level, t.parent_concept_id, p.concept_name AS parent_name,
       CAST(coalesce(ch.n, 0) AS BIGINT) AS children
FROM tree t
LEFT JOIN concept c ON c.concept_id = t.concept_id
LEFT JOIN concept p ON p.concept_id = t.parent_concept_id
LEFT JOIN (SELECT parent_concept_id, count(*) AS n FROM tree GROUP BY 1) ch ON ch.parent_concept_id = t.concept_id
ORDER BY t.level, t.parent_concept_id, t.concept_id
"""
