import argparse
import collections
import decimal
import json
import logging
import random
import re
import typing
import unittest

import numpy as np
import pytest

from pacsloom.llm import secrets

from .rows import ODD_TEXTS, documents, sentence

# All credentials here are made up for the tests.
HEX = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
RANDOM = "kP9xQ2vLr7TzWm4NbY8cHd3JfGs6"
PLAIN = ["getUserAccountSettingsFromDatabase", "quiet_river_and_the_old_harbour", "well-known-market-place-in-winter"]


@pytest.fixture(scope="module")
def model(spark):
    # The standard library's own descriptions serve as ordinary text.
    ordinary = [m.__doc__ for m in (argparse, collections.OrderedDict, decimal, json, logging, random.Random, typing, unittest, re, str, dict)]
    return secrets.train(secrets.labelled_tokens(documents(spark, [str(t) for t in ordinary] * 3)))


def by_pattern(text):
    keep = []
    for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII
    ):
        keep += [(m.start(), m.end(), "assign")] if len(m[2]) >= 6 else []
    keep += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    keep += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(keep, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_fixed_patterns():
    draw = np.random.default_rng(0)
    parts = ["password", "PassWd", "ſecret", "api_key", "apikey", "token", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", HEX, "abc", "é", "x"]
    for _ in range(3000):
        text = "".join(draw.choice(parts, 12))
        assert secrets.fixed_spans(text) == by_pattern(text)


def test_random_tokens_without_a_name(model):
    assert model.is_secret(RANDOM)
    assert [p for p in PLAIN if model.is_secret(p)] == []
    assert secrets.find_spans(f"see é {RANDOM} here", model) == [(6, 6 + len(RANDOM), "random")]


def test_scan_and_redact(spark, model):
    texts = [f'ü token = "{HEX}" end', f"a {RANDOM} b", sentence(3, 50), *ODD_TEXTS]
    rows = secrets.scan_secrets(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [(s["kind"], s["start"], s["end"]) for s in rows[0]["spans"]] == [("assign", 2, 11 + 40), ("hex", 11, 51)]
    assert all(not r["spans"] for r in rows[2:])
    docs = documents(spark, texts)
    clean = secrets.redact_documents(docs, model)
    assert clean.schema == docs.schema
    clean = clean.orderBy("doc_id").collect()
    assert clean[0]["text"] == 'ü [SECRET]" end' and clean[0]["n_chars"] == 15
    assert [r["text"] for r in clean[2:]] == texts[2:]
