import random
import re
from collections import Counter

from pacsloom.llm import spelling

from .rows import ODD_TEXTS, documents


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts):
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 7)
    words = {w: n for w, n in counts.items() if n >= 2}
    forms, rows = {}, {}
    for word, n in words.items():
        others = sorted((-words[o], o) for o in words if near(word, o))
        form = others[0] if others and -others[0][0] >= 10 * n else None
        forms[word] = form and form[1]
        rows[word] = (n, len(others), form and -form[0])
    out = set()
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, n_near, form_n))
    return out


def variants(spark, texts):
    rows = [tuple(r) for r in spelling.spelling_variants(documents(spark, texts).repartition(3)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_texts(seed, count):
    """Texts of frequent words and their misspellings, made up for the test."""
    pick = random.Random(seed)
    letters = "abcdeé×ÀÿZ"
    words = ["".join(pick.choice(letters) for _ in range(pick.randint(6, 11))) for _ in range(40)]
    texts = []
    for _ in range(count):
        own = []
        for _ in range(60):
            word = pick.choice(words[: pick.choice([2, 10, 40])])
            for _ in range(pick.choice([0] * 12 + [1, 2])):
                at = pick.randrange(len(word))
                word = word[:at] + pick.choice(["", pick.choice(letters), word[at] * 2]) + word[at + 1 :]
            own.append(word)
        texts.append(pick.choice([" ", "-", "1 "]).join(own))
    return texts


def test_same_as_comparing_all_words(spark):
    chain = ["aaaaaaaaaa"] * 2 + ["aaaaaaaaab "] * 25 + ["aaaaaaaabb "] * 260 + ["aaaaaaabbb,"] * 2700 + ["lllllll llllllll"] * 2
    texts = made_up_texts(1, 150) + chain + ODD_TEXTS + ["x" * 70_000, "x" * 70_000, "x" * 69_999 + " " + "x" * 69_999]
    expected = brute_force(texts)
    assert ("aaaaaaaaaa", "aaaaaaaaab", "aaaaaaabbb", 2, 1, 25) in expected
    assert sum(r[1] is not None for r in expected) > 20
    assert variants(spark, texts) == expected


def test_vocabulary_in_several_passes(spark, monkeypatch):
    texts = made_up_texts(2, 60)
    monkeypatch.setattr(spelling, "PASS_WORDS", 50)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 30)
    assert variants(spark, texts) == brute_force(texts)


def test_no_words(spark):
    assert variants(spark, []) == set()
    assert variants(spark, [None, "", "short words only"]) == set()
