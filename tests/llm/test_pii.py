"""Tests for regex-based and CRF-based PII detection. All PII is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.crf import ChainModel, PackedSequences
from holdfast.llm.pii import fit_tagger, find_pii_spans, redact
from holdfast.llm.pii_examples import generate_example_rows, build_synthetic_examples
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_matches(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", match))]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(build_synthetic_examples(spark))


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3, 2])
    model = ChainModel(np.zeros((0, 3)), rng.normal(size=(3, 3)))
    scores = rng.normal(size=(lengths.sum(), 3))
    best_states = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(sequence_scores))))
        path_scores = sequence_scores[np.arange(len(sequence_scores)), paths].sum(
            axis=1
        )
        path_scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_states += paths[path_scores.argmax()].tolist()
        marginals += [np.bincount(states, path_probs) for states in paths.T]
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])

    assert model.viterbi(scores, lengths).tolist() == best_states
    sequences = PackedSequences(lengths)
    actual = model.expectations(scores[sequences.tokens], sequences)
    assert np.allclose(
        actual[0], np.array(marginals)[sequences.tokens]
    ) and np.allclose(actual[1], transition_counts)


def test_tagger_exact_match_rate_on_held_out_examples(tagger):
    texts, spans = zip(*generate_example_rows(1_000, seed=7))
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(tagger.tag(texts), spans)]
        )
        >= 0.95
    )


def test_regex_spans_match_reference_patterns(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"a_@.-+( )é🙂٣",
        "0",
        "25",
        "256",
        "1.2.",
        "b.c",
        "4111 1111 ",
        "1111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.2.3.4",
        "+4111111111119",
        "1.2.3.4@a.b",
    ]
    detected = evaluate_column(spark, texts, find_pii_spans("text", tagger))
    regex_spans = [
        [tuple(s.values())[:3] for s in spans if not s["learned"]] for spans in detected
    ]
    assert regex_spans == [find_reference_matches(text) for text in texts]
    assert {span[0] for spans in regex_spans for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_redaction(spark, tagger):
    expected = {
        "🙂 Dear Émile Zorblat, see jo@x.example.": "🙂 Dear [NAME], see [EMAIL].",
        "pay 4111 1111 1111 1111 or ring (555) 010-4477 now": "pay [CARD] or ring [PHONE] now",
        'so token = "0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d"': 'so token = "[SECRET]"',
        "with password=5aaa9ac60bfe74b24b at 10.0.0.1": "with password=[SECRET] at [IP]",
        "she lives at 221 Quibble Street in town": "she lives at [ADDRESS] in town",
    }
    expected |= {
        text: text for text in [*EDGE_CASE_TEXTS, "The Apache License, Version 2.0."]
    }
    assert evaluate_column(spark, list(expected), redact("text", tagger)) == list(
        expected.values()
    )


def test_long_character_runs_are_scanned_in_linear_time(spark, tagger):
    texts = ["a" * 10**6 + " @", "1" * 10**6, "0" * 5_000 + ".1.1.1"]
    detected = evaluate_column(spark, texts, find_pii_spans("text", tagger))
    assert [[s["kind"] for s in spans if not s["learned"]] for spans in detected] == [
        [],
        [],
        ["ip"],
    ]


def test_untrained_tagger_redacts_only_regex_matches(spark):
    untrained = fit_tagger(build_synthetic_examples(spark, rows=0))
    texts = ["Dear Ann Bee, a@b.example"]
    assert evaluate_column(spark, texts, redact("text", untrained)) == [
        "Dear Ann Bee, [EMAIL]"
    ]


def test_report_matches_reference_and_finds_no_pii_in_plain_prose(
    result, small_dir, sample_texts
):
    report = result(jobs.personal_data, small_dir).sort_values("doc_id")
    for text, row in zip(sample_texts, report.itertuples(), strict=True):
        matches = [":".join(map(str, span)) for span in find_reference_matches(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(matches).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert set(matches) <= set(row.spans.split(","))
        assert re.search("[0-9@]|AKIA", text) or not row.spans
