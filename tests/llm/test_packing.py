import random
import zlib

import numpy as np
import pytest

from pacsloom.llm import packing

from .rows import ODD_TEXTS, documents, sentence


def ids_by_hand(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_round_trip(spark):
    texts = [sentence(i, 5 + 90 * (i % 11)) for i in range(60)]
    texts += ["Don't SHOUT, it's 3.14!! <|endoftext|> <|ENDOFTEXT|> a.b,c. d.,", "É\u0301 H\u0331 İstanbul ΣΑΣ a\u00a0b\x1cc\x0bd", *ODD_TEXTS]
    rows = packing.pack_documents(documents(spark, texts), packing.default_tokenizer()).collect()
    for i, text in enumerate(texts):
        ids = np.array(ids_by_hand(text), "<u4")
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in mine] == list(range(0, len(ids), 2048)), text
        for r in mine:
            part = ids[r["start"] : r["start"] + 2048]
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes())), text
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 2048
    assert len(used) <= sum(used.values()) // 2048 + 2


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece(seed):
    pick = random.Random(seed)
    counts = {pick.randint(1, 64): pick.randint(1, 500) for _ in range(pick.choice([1, 5, 40]))}
    plan = packing.PackingPlan(counts, 64)
    filled = {}
    placed = dict.fromkeys(counts, 0)
    for length, first, count, sequence, offset in sorted(plan.places, key=lambda p: (p[0], p[1])):
        assert first == placed[length]
        placed[length] += count
        for k in range(count):
            filled.setdefault(sequence + k, []).append((offset, length))
    assert placed == counts and len(filled) == plan.sequences
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_exact_fillings_leave_no_room():
    plan = packing.PackingPlan({40: 10, 20: 10, 4: 10, 64: 3, 16: 40, 32: 2}, 64)
    assert plan.sequences == 10 + 3 + 10 + 1


def test_repeated_rows_and_empty_table(spark):
    file = packing.default_tokenizer()
    rows = packing.pack_documents(documents(spark, ["same text"] * 5, [1, 1, None, None, 2]), file).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 5
    assert packing.pack_documents(documents(spark, []), file).count() == 0
