import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from pacsloom.llm import sharding

from .rows import ODD_TEXTS, documents, sentence


def placed(spark, texts, ids=None, shards=4):
    rows = sharding.shard_documents(documents(spark, texts, ids).repartition(3), shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    return rows


def spread(rows, column):
    total = Counter()
    for r in rows:
        total[r["shard"]] += r[column] if column else 1
    return max(total.values()) / min(total.values())


def test_every_row_once_with_its_size(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS, "one two\tthree"]
    rows = placed(spark, texts)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
    assert {r["tokens"] for r in rows if r["doc_id"] == len(texts) - 1} == {3}


def test_equal_loads_and_groups_together(spark):
    texts = [sentence(i % 1500, 3 + i % 1500 % 97) for i in range(2000)]
    rows = placed(spark, texts)
    assert max(spread(rows, c) for c in ("size", "tokens", None)) < 1.02
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r["doc_id"]]].add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())


def test_very_large_group_is_split(spark):
    texts = [sentence(i, 40) for i in range(1200)] + ["a short text"] * 900
    rows = placed(spark, texts)
    assert max(spread(rows, c) for c in ("size", None)) < 1.05


def test_repeated_rows_and_empty_table(spark):
    assert len(placed(spark, ["same"] * 50 + [None] * 3, [1] * 50 + [None] * 3)) == 53
    assert placed(spark, []) == []


def test_placement_balances_every_kind_of_load():
    pick = random.Random(5)
    loads = np.array([[pick.lognormvariate(8, 1.2), pick.lognormvariate(5, 1), pick.randint(1, 9)] for _ in range(5000)])
    shards = sharding.place_parcels(loads, 16)
    sums = np.stack([loads[shards == s].sum(axis=0) for s in range(16)])
    assert (sums.max(axis=0) / sums.min(axis=0)).max() < 1.02
