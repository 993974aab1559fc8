"""Studies of one patient, linked over shared identifiers."""

import random
from collections import defaultdict

from pacsloom.operators import graph, identifiers
from pacsloom.plans import identifiers as jobs

OTHER = "array<struct<PatientID: string, IssuerOfPatientID: string, TypeOfPatientID: string>>"
SCHEMA = f"StudyInstanceUID string, PatientID string, IssuerOfPatientID string, OtherPatientIDsSequence {OTHER}"


def by_hand(carried):
    """Groups of studies from ``{study: set of identifiers}``, found by walking the links."""
    holders = defaultdict(set)
    for study, ids in carried.items():
        for i in ids:
            holders[i].add(study)
    out, seen = {}, set()
    for start in carried:
        if start in seen:
            continue
        group, ids, open_ = {start}, set(), [start]
        while open_:
            for i in carried[open_.pop()] - ids:
                ids.add(i)
                open_ += holders[i] - group
                group |= holders[i]
        seen |= group
        sizes = [sum(kind == k for kind, _ in ids) for k in "PN"]
        out.update((study, (min(group), len(group), *sizes)) for study in group)
    return out


def found(rows):
    return {r[0]: tuple(r)[1:] for r in rows}


def test_long_chain_and_placeholder(spark):
    rows = [(f"c{i:04}", f"p{i // 2 * 2 + k}", "L", None) for i in range(1000) for k in (0, 1) if i % 2 == 0 or k == 0]
    rows += [(f"c{i:04}", f"p{i + 1}", "L", None) for i in range(1, 1000, 2)]
    rows += [(f"x{i:03}", "TEST", None, None) for i in range(500)] + [("x000", "own", "L", None), ("alone", "me", None, None)]
    rows += [("z", " TEST", None, None), rows[0], rows[-1]]
    carried = defaultdict(set)
    for study, patient, *_ in rows:
        carried[study].add(("P", patient))
    result = identifiers.patient_identity_groups(spark.createDataFrame(rows, SCHEMA), hot_rows=100).collect()
    assert len(result) == len(carried)
    assert found(result) == by_hand(carried)
    assert found(result)["c0999"][:2] == ("c0000", 1000) and found(result)["x003"] == ("x000", 500, 2, 0)


def test_numbers_link_in_any_slot(spark):
    number = "943 476 5919"  # a made-up number with a right check digit
    rows = [
        ("a", "L1", "L", [("9434765919", "NHS", None)]),
        ("b", number, "NHS", None),
        ("c", "L2", "L", [("9434765918", "NHS", None), ("9434765919", "OTHER", None)]),
    ]
    result = found(identifiers.patient_identity_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert result == {"a": ("a", 2, 2, 1), "b": ("a", 2, 2, 1), "c": ("c", 1, 1, 0)}


def test_whole_table(spark, sf0001):
    flagged = jobs.flag_nhs_numbers(spark, sf0001).filter("valid").collect()
    carried = defaultdict(set)
    for r in jobs._usable(spark, sf0001).select("StudyInstanceUID", "PatientID").collect():
        carried[r[0]].add(("P", r[1]))
    for r in flagged:
        carried[r["StudyInstanceUID"]].add(("N", r["nhs_number"]))
    assert found(jobs.patient_identity_groups(spark, sf0001).collect()) == by_hand(carried)


def test_components_of_random_graphs(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)]
    carried = defaultdict(set)
    for n, (a, b) in enumerate(edges):
        carried[a].add(("P", n)), carried[b].add(("P", n))
    roots = {r["node"]: r["root"] for r in graph.connected_components(spark.createDataFrame(edges, "x long, y long"), 5).collect()}
    assert roots == {n: g[0] for n, g in by_hand(carried).items() if g[1] > 1}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_digits_are_stripped_once_where_a_filter_moves_down(spark):
    rows = [("a", "943 476 5919", "NHS", None)]  # a made-up number with a right check digit
    flagged = identifiers.flag_nhs_numbers(identifiers.expand_patient_ids(spark.createDataFrame(rows, SCHEMA)))
    valid = flagged.filter("valid")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 2
    assert [r["nhs_number"] for r in valid.collect()] == [9434765919]


def test_stars_are_left_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(graph, "lookup_join", None)
    stars = spark.createDataFrame([(5, 1), (1, 7), (7, 1), (9, 8), (3, 3)], "a long, b long")
    assert sorted(map(tuple, graph.connected_components(stars).collect())) == [(1, 1), (5, 1), (7, 1), (8, 8), (9, 8)]
