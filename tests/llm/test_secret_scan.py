"""Test secret scanning. All credentials are fake, either handwritten or from a seeded RNG."""

import random
import re
from collections import Counter
from itertools import pairwise
from math import exp, inf, log
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from seatledger.llm.automata import Automaton
from seatledger.llm.secret_formats import shape_of
from seatledger.llm.secret_scan import learn_formats, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_rule_spans(text, whole=False):
    rules = [
        ("assign", re.compile(SECRET_ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_state_merging_recovers_a_small_automaton():
    rng = random.Random(0)
    examples = [
        "x" + "ab" * int(rng.expovariate(0.693)) + rng.choice("yz") for _ in range(3000)
    ]
    automaton = Automaton.learn(examples)
    assert len(automaton.states) == 4
    assert exp(automaton.log_likelihood("xaby")) == pytest.approx(1 / 8, rel=0.1)
    assert (
        automaton.log_likelihood("x" + "ab" * 50 + "z")
        > -inf
        == automaton.log_likelihood("xay")
    )


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "toKen",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
    ]
    parts += [
        "😀",
        "é",
        "AKIA",
        "ABCDEFG1",
        "0123abcd",
        "deadbeef",
        "x.y-z",
        "=",
        "token=abc",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=80))) for n in range(200, 700)),
    ]
    rows.append((900, generate_text(0, 50_000) + " secret = " + "Ab1" * 40_000))
    scanned_rows = scan_secrets(documents(spark, rows, clashing=True)).collect()
    assert Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind != "inferred"))
        for row in scanned_rows
    ) == Counter((doc_id, find_rule_spans(text)) for doc_id, text, *_ in rows)


def test_learned_formats_detect_standalone_credentials_without_false_positives(spark):
    rng = random.Random(2)

    def make_random_text(length):
        return "".join(rng.choices(ascii_letters + digits, k=length))

    def make_clean_text(n):
        addresses = f"user.{n}@mail{n % 9}.example.com 10.{n % 250}.200.117"
        return f"{generate_text(n, 30)} {addresses} getUserName{n}"

    key_factories = [
        lambda: "zzk_" + make_random_text(32),
        lambda: make_random_text(40),
        lambda: "Q9-x" + "7" * 9,
    ]
    training_rows = [
        (n, f"{make_clean_text(n)} token: {key_factories[n % 2]()}") for n in range(200)
    ]
    standalone_keys = {1000 + n: key_factories[n % 3]() for n in range(90)}
    clean_rows = [(2000 + n, make_clean_text(2000 + n)) for n in range(300)]
    docs = documents(
        spark,
        [
            *training_rows,
            *clean_rows,
            *((n, f"é use {key}.") for n, key in standalone_keys.items()),
        ],
    )
    known_secrets = [("partner", "Q9-x" + "5" * length) for length in range(8, 13)]
    scanned_df = scan_secrets(
        docs, spark.createDataFrame(known_secrets, "kind string, text string")
    )
    spans = {
        row.doc_id: [span[:3] for span in row.spans] for row in scanned_df.collect()
    }
    detected_ids = [
        n
        for n, key in standalone_keys.items()
        if spans[n] == [("inferred", 6, 6 + len(key))]
    ]
    assert len(detected_ids) >= 0.9 * len(standalone_keys)
    assert not any(spans[n] for n, _ in clean_rows)


def test_background_model_is_trained_on_all_candidates(spark):
    rng = random.Random(3)
    shapes = ["".join(rng.choices("0agAG-", k=14)) for _ in range(3000)]
    shapes += [shapes[0]] * 50 + ["g/" * 400]
    rows = [("other", shape.replace("g", "x", 1) + "=") for shape in shapes]
    formats = learn_formats(
        spark.createDataFrame(rows, "kind string, shape string"), 900, 512
    )
    bigram_counts = Counter(
        bigram for shape in shapes for bigram in pairwise(["", *shape, ""])
    )
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    for shape in (shapes[-1], *shapes[:20]):
        expected = sum(
            log(bigram_counts[bigram] / context_counts[bigram[0]])
            for bigram in pairwise(["", *shape, ""])
        )
        assert formats.ordinary.log_likelihood(shape) == pytest.approx(expected)


def test_detects_single_case_credentials_and_ignores_long_words(spark):
    rng = random.Random(4)

    # Both key formats are fictional and exist only for this test.
    def make_key(n):
        if n % 2:
            return "zzk_" + "".join(rng.choices(ascii_lowercase, k=24))
        return "-".join("".join(rng.choices(ascii_uppercase, k=4)) for _ in range(4))

    known_secrets = [(f"issuer{n % 2}", make_key(n)) for n in range(600)]
    standalone_keys = {n: make_key(n) for n in range(40)}
    long_words = (
        "internationalization RESPONSIBILITIES state-of-the-art snake_case_name"
    )
    clean_rows = [(n, f"{generate_text(n, 60)} {long_words}") for n in range(100, 600)]
    docs = documents(
        spark,
        [*clean_rows, *((n, f"use {key}.") for n, key in standalone_keys.items())],
    )
    scanned_df = scan_secrets(
        docs, spark.createDataFrame(known_secrets, "kind string, text string")
    )
    spans = {
        row.doc_id: [span[:3] for span in row.spans] for row in scanned_df.collect()
    }
    detected_ids = [
        n
        for n, key in standalone_keys.items()
        if spans[n] == [("inferred", 4, 4 + len(key))]
    ]
    assert len(detected_ids) == len(standalone_keys)
    assert not any(spans[n] for n, _ in clean_rows)


def test_shape_masks_everything_except_prefix():
    assert shape_of("zzk_Zx81cE-q") == "zzk_Gg00aA-g"
