"""Compare substring deduplication with a brute-force reference, and the run-length index with a suffix array."""

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.repeats import remove_repeats
from earshot.llm.run_length_index import RunLengthIndex
from earshot.llm.texts import concat_texts, merge_spans, parts_between
from tests.llm.corpus import edge_case_rows, generate_text, table

PASSAGE = generate_text("passage", 60)
LINE = generate_text("line", 12)
ROWS = [
    *edge_case_rows(),
    *(
        (n, f"{generate_text(n, 30)} {PASSAGE} {generate_text(-n, 30)}")
        for n in range(1, 20)
    ),
    *(
        (
            50 + n,
            f"{generate_text(n % 9, 9)} {LINE} {generate_text(f'end {n % 11}', 20)}",
        )
        for n in range(30)
    ),
    *((100 + n, generate_text("copy")) for n in range(10)),
    (200, "ab" * 51),
    (201, "é" * 50),
    (202, generate_text("stutter", 5) * 30),
    (203, generate_text("long", 30_000)[32_700:33_000]),
    (204, "<" + PASSAGE.encode()[:99].decode(errors="ignore")),
    *(
        (205 + half, generate_text("halves", 40)[75 * half : 75 * half + 75])
        for half in range(2)
    ),
    (207, generate_text("halves", 40)[:150]),
]


def reference_remove_repeats(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append((start, start + window))
            seen.add(data[start : start + window])
        removed_offsets = {offset for span in spans for offset in range(*span)}
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(offset - 1 not in removed_offsets for offset in removed_offsets),
            kept_bytes,
        )
    return Counter(results[row] for row in rows)


def assert_matches_reference(spark, rows, window):
    actual = remove_repeats(table(spark, rows), window).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in actual
    ) == reference_remove_repeats(rows, window)


@pytest.mark.usefixtures("either_grouping")
def test_removes_exactly_the_bytes_in_previously_seen_windows(spark):
    assert_matches_reference(spark, ROWS, 100)


def test_minimum_window_size_matches_reference(spark):
    assert_matches_reference(spark, [row for row in ROWS if row[0] in range(300)], 8)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0\n\xff"), min_size=9, max_size=40).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_agree_with_suffix_array(strings):
    data, bounds = concat_texts(strings)
    symbols = [symbol for string in strings for symbol in (*string, -1)][:-1] + [-2]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    matches = [
        match
        for batch in RunLengthIndex(data, bounds, 9).matching_statistics()
        for match in zip(*batch)
    ]
    assert len({match[0] for match in matches}) == sum(
        len(string) - 8 for string in strings
    )
    for position, rank, predecessor, length in matches:
        assert (suffix_array[rank], suffix_array[rank - 1]) == (position, predecessor)
        assert length == len(
            os.path.commonprefix(
                [symbols[position : position + 9], symbols[predecessor:]]
            )
        )


def test_merges_adjacent_and_overlapping_spans():
    spans = merge_spans([(6, 7), (1, 3), (3, 5), (2, 4)])
    assert (spans, parts_between("01234567", spans)) == (
        [(1, 5), (6, 7)],
        ["0", "5", "7"],
    )
