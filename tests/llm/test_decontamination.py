"""Compare leak detection with a dynamic-programming edit distance. Benchmark items and edits are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.decontamination import drop_leaks, edit_distances, find_leaks
from tests.llm.corpus import collect_row_counts, edge_case_rows, generate_text, table

ITEMS = [(n, generate_text(f"item {n}", 4 + 5 * n)) for n in range(8)]
EDGE_CASE_ITEMS = [
    *ITEMS,
    ITEMS[3],
    (20, None),
    (21, "?!"),
    (22, "the of"),
    (None, ITEMS[2][1]),
]


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "ж", "ж" + text[pos]]) + text[pos + 1 :]
    return text


def contaminated_rows():
    rng = Random(2)
    for doc_id in range(120):
        item = rng.choice(ITEMS)[1]
        leak = apply_random_edits(rng, item, rng.randint(0, len(item) // 7))
        yield doc_id, f"{generate_text(doc_id, doc_id % 3 * 5)} {leak} {generate_text(-doc_id, doc_id % 4 * 5)}".strip()


HALF = len(ITEMS[6][1]) // 2
ROWS = [
    *contaminated_rows(),
    *edge_case_rows(3_000),
    (200, ITEMS[6][1][:HALF]),
    (201, ITEMS[6][1][HALF:]),
    *[(202, "\U0001f3b5 -- " + ITEMS[4][1].upper().replace(" ", "!!\n") * 2)] * 2,
]


def normalised(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower())


def substring_edit_distances(pattern, text):
    """Return the last row of the edit-distance matrix, allowing a match to start anywhere in ``text``."""
    code_points = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


@pytest.fixture(scope="module")
def all_distances():
    long_items = [
        (item_id, item)
        for item_id, text in set(EDGE_CASE_ITEMS)
        if len(item := normalised(text).strip()) >= 16
    ]
    short_items = [
        (item_id, item)
        for item_id, text in set(EDGE_CASE_ITEMS)
        if 0 < len(item := normalised(text).strip()) < 16
    ]
    exact_matches = [
        (d, i, 0, len(item), t)
        for d, t in ROWS
        for i, item in short_items
        if f" {item} " in f" {normalised(t)} "
    ]
    return exact_matches + [
        (d, i, substring_edit_distances(item, normalised(t)).min(), len(item), t)
        for d, t in ROWS
        for i, item in long_items
    ]


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0.1, 10**6), (0.1, 400), (0, 10**6), (0.25, 10**6)]
)
def test_finds_all_leaks_within_error_rate(
    spark, all_distances, error_rate, block_chars
):
    docs = table(spark, ROWS)
    items = table(spark, EDGE_CASE_ITEMS, "item_id text")
    matches = [row for row in all_distances if row[2] <= int(row[3] * error_rate)]
    # Two texts share a doc_id, and only one of them contains a benchmark item.
    expected = Counter(row[:3] for row in matches)
    contaminated = {(row[0], row[4]) for row in matches}
    actual = find_leaks(
        docs, items, error_rate=error_rate, block_chars=block_chars
    ).collect()
    assert Counter(row[:3] for row in actual) == expected and expected
    for doc_id, item_id, distance, start, end in actual:
        item = normalised(dict(EDGE_CASE_ITEMS)[item_id]).strip()
        span = normalised(dict(contaminated)[doc_id][start:end])
        assert (
            substring_edit_distances(item, span)[-1]
            == distance
            >= abs(len(span) - len(item))
        )
    clean_docs = drop_leaks(docs, items, error_rate=error_rate, block_chars=block_chars)
    assert collect_row_counts(clean_docs, "doc_id", "text") == Counter(
        row for row in ROWS if row not in contaminated
    )


def test_short_items_require_exact_whole_word_match(spark):
    contaminated = [
        "Blue whale",
        "blue whales and a BLUE, whale!",
        "请问蓝鲸有多大呢",
        "\U0001f3b5blue whale",
    ]
    clean = ["blue whales", "skyblue whale", "blue whole", "blue", "whale", "?!"]
    docs = table(spark, list(enumerate(contaminated + clean)))
    items = table(
        spark, [(1, "Blue whale?"), (2, "蓝鲸有多大"), (3, "?!")], "item_id text"
    )
    expected = [(0, 1, 0, 0, 10), (1, 1, 0, 18, 29), (2, 2, 0, 2, 7), (3, 1, 0, 1, 11)]
    assert collect_row_counts(find_leaks(docs, items)) == Counter(expected)
    assert collect_row_counts(drop_leaks(docs, items), "text") == Counter(
        (text,) for text in clean
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_leaks(
        table(spark, ROWS), table(spark, [], "item_id text")
    ).count() == len(ROWS)


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=64) | st.text("ab", min_size=64, max_size=64),
    st.text("abc", max_size=90),
)
def test_bit_parallel_distances_match_reference(pattern, text):
    match_masks = [
        sum(
            1 << pos
            for pos, pattern_char in enumerate(pattern)
            if pattern_char == text_char
        )
        for text_char in text
    ]
    vectorized = edit_distances(
        (np.uint64([mask]) for mask in match_masks), np.uint64([len(pattern)])
    )
    expected = substring_edit_distances(pattern, text)[1:].tolist()
    assert (
        list(edit_distances(match_masks, len(pattern)))
        == [values[0] for values in vectorized]
        == expected
    )
