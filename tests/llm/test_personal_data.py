import re

import numpy as np

from pacsloom.llm import personal_data as pd_

from .rows import ODD_TEXTS, documents

# Addresses and numbers here are made up for the tests.


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def by_pattern(text):
    keep = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        keep += [(m.start(), m.end(), "ip")] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        keep += [(m.start(), m.end(), "card")] if 14 <= len(digits) <= 19 and luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        keep += [(m.start(), m.end(), "phone")] if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return sorted(keep, key=lambda s: (s[0], pd_.KINDS.index(s[2])))


def test_plain_identifiers_match_the_patterns():
    draw = np.random.default_rng(0)
    parts = ["a", "b.c", "@", "mail", ".", "_", "é", " ", "-", "+", "1", "22", "255", "256", "007", "4111 1111 1111 1111", "(", ")", "x@y.z"]
    for _ in range(6000):
        text = "".join(draw.choice(parts, 14))
        assert pd_.plain_spans(text) == by_pattern(text), text


def disguised(text):
    return [(text[a:b], kind) for a, b, kind in pd_.disguised_spans(text, pd_.plain_spans(text))]


def test_disguised_identifiers_keep_their_place():
    assert disguised("é write to jo.doe (at) example [dot] com now") == [("jo.doe (at) example [dot] com", "email")]
    assert disguised("jo at example dot com") == [("jo at example dot com", "email")]
    assert disguised("to jо@exаmple.com") == [("jо@exаmple.com", "email")]
    phone = "+four four two zero seven nine four six zero nine five eight"
    assert disguised(f"call {phone}") == [(phone, "phone")]
    assert disguised("+４４ 20 7946 0958 x") == [("+４４ 20 7946 0958", "phone")]
    card = "four one one one one one one one one one one one one one one one"
    assert disguised(f"pay {card} now") == [(card, "card")]
    for clean in ("we met at noon and the dot was red", "one two three", "at example.com there is", "a (at) b"):
        assert disguised(clean) == []


def test_an_address_is_found_whatever_stands_elsewhere():
    for address in ("jane at example.com", "jane at example.com.au", "jane AT mail.example.com"):
        for rest in ("", " The dot was red.", " One two.", " a (at) b"):
            assert (address, "email") in disguised(f"mail {address}, please.{rest}")


def test_digits_may_be_spelled_in_part_and_in_any_case():
    for written, kind in (
        ("one nine two dot one six eight dot zero dot one", "ip"),
        ("10 dot Zero dot 0 dot SEVEN", "ip"),
        ("+44 20 seven nine four six 0958", "phone"),
        ("+44 20 7946 Nine-five-eight", "phone"),
        ("4111 one one one one 1111 1111", "card"),
        ("Four One One One-1111-1111-1111", "card"),
        ("Four One One One " + "one " * 11 + "ONE", "card"),
    ):
        assert disguised(f"see {written}, please") == [(written, kind)]


def test_number_words_beside_an_identifier_hide_nothing():
    card = "４111 1111 1111 1111"
    for text in (f"this one {card} is", f"pay {card} one day", f"no {card} one two", f"one {card} one"):
        assert disguised(text) == [(card, "card")]
    assert disguised("this one 4111 one one one one 1111 1111") == [("4111 one one one one 1111 1111", "card")]
    for clean in ("one of two, three or four", "version one dot two", "ſix ſeven eıght", "one dot two dot three dot 256"):
        assert disguised(clean) == []


def test_scan(spark):
    texts = ["mail jo@example.com", "ip 10.0.0.1, jo at example dot com", *ODD_TEXTS]
    rows = pd_.scan_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert [len(r["plain"]) for r in rows[:2]] == [1, 1]
    assert [len(r["spans"]) for r in rows[:2]] == [1, 2]
    assert not any(r["spans"] for r in rows[2:])


def test_places_in_prose_are_no_addresses():
    for clean in ("see us at example.com", "Look at www.site.org", "meet jo at noon.then leave", "he came at 10.30 pm"):
        assert disguised(clean) == []
    assert disguised("write us at example dot com") == [("us at example dot com", "email")]
    assert disguised("jo at mail.example.co.uk.") == [("jo at mail.example.co.uk", "email")]
