"""Tests for the secret regexes, CRF tagger and CRF algorithms. All keys and passwords here are fake."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from earshot.llm import secret_scan
from earshot.llm.crf import PADDING, TAGS, Chain, likelihood_gradient, viterbi
from earshot.llm.secret_examples import generate_hard_negative, generate_secret
from tests.llm.corpus import edge_case_rows, generate_text, table

HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [
        *edge_case_rows(),
        *((n, generate_text(n)) for n in range(200)),
        (200, f"token={HEX} {HEX}"),
    ]
    return secret_scan.fit(table(spark, rows))


@pytest.mark.parametrize(
    "text, spans",
    [
        (
            f"é\U0001f3b5 Api_Key\" :  '{HEX}'",
            [("assign", 3, 40, 16), ("hex", 16, 40, 16)],
        ),
        (
            "password=12345 PASSWD:123456 token\t=123456 ſecret=123456",
            [("assign", 15, 28, 22)],
        ),
        ("token=token:123456", []),
        ("AKIA" + "X" * 15 + " xAKIA" + "7" * 16, [("access", 21, 41, 21)]),
        (f"{HEX[1:]} g{HEX}a", [("hex", 25, 50, 25)]),
    ],
)
def test_patterns_return_leftmost_matches_with_code_point_offsets(text, spans):
    assert secret_scan.find_pattern_spans([text]) == [spans]


def test_detects_held_out_secrets_and_ignores_hard_negatives(scanner):
    rng = Random("held out")
    lead = generate_text("lead", 20)
    tail = generate_text("tail", 20)
    secrets = [generate_secret(rng) for _ in range(300)]
    detections = scanner.find(
        [
            f"{lead} {prefix}{secret}{suffix} {tail}"
            for prefix, secret, suffix in secrets
        ]
    )
    expected_offsets = [
        (len(f"{lead} {prefix}"), len(f"{lead} {prefix}{secret}"))
        for prefix, secret, _ in secrets
    ]
    assert (
        np.mean(
            [
                any(span.value == offsets for span in spans)
                for spans, offsets in zip(detections, expected_offsets)
            ]
        )
        > 0.9
    )
    false_positives = scanner.find(
        [
            f"{generate_text(-n, 50)} {generate_hard_negative(rng)} {tail}"
            for n in range(300)
        ]
    )
    assert sum(map(bool, false_positives)) <= 3


def test_redacts_secrets_and_preserves_other_text(spark, scanner):
    cases = {text: text for _, text in edge_case_rows()}
    cases[f'zé token = "{HEX}" and'] = 'zé token = "[SECRET]" and'
    cases["zé zé see ghp_16C7e42F292c6912E7710c838347Ae178B4a now"] = (
        "zé zé see [SECRET] now"
    )
    docs = table(spark, list(enumerate(cases)))
    assert dict(docs.select("text", scanner.redacted(col("text"))).collect()) == cases


def test_batch_tagging_matches_single_text_tagging(scanner):
    texts = [
        "the password is",
        "hunter22",
        "",
        *("".join(generate_secret(Random(n))) for n in range(40)),
    ]
    assert scanner.find(texts) == [scanner.find([text])[0] for text in texts]


@pytest.mark.parametrize("n_places", range(1, 8))
def test_viterbi_matches_brute_force_search(n_places):
    for scores in np.random.default_rng(n_places).normal(size=(5, 3, 3, n_places)):
        paths = product(TAGS, repeat=n_places)
        assert tuple(viterbi(scores)) == max(
            paths, key=lambda path: scores[(0, *path[:-1]), path, range(n_places)].sum()
        )


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(2, 4, 2))
    tags = np.array([[0, 1], [1, 2], [2, PADDING], [0, PADDING]])

    def log_likelihood(params):
        total = 0
        for feature_ids, gold_tags in zip(features.T, tags.T):
            gold_tags, emissions = tuple(gold_tags[gold_tags != PADDING]), params[3:][
                feature_ids
            ].sum(axis=1)
            paths = product(TAGS, repeat=len(gold_tags))
            scores = {
                p: emissions[range(len(p)), p].sum() + params[(0, *p[:-1]), p].sum()
                for p in paths
            }
            total += scores[gold_tags] - np.logaddexp.reduce(list(scores.values()))
        return total

    point, direction = rng.normal(size=(2, 7, 3))
    gradient = likelihood_gradient(Chain(point[3:], point[:3]), features, tags)
    slope = (
        log_likelihood(point + 1e-6 * direction)
        - log_likelihood(point - 1e-6 * direction)
    ) / 2e-6
    assert (
        np.vstack([gradient.transitions, gradient.weights]) * direction
    ).sum() == pytest.approx(slope, rel=1e-5)
