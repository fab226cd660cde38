"""Compare tokenized pieces with direct tokenizer output, and packing with sequential best-fit decreasing."""

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from earshot.llm.packing import pack_best_fit, assemble_sequences
from earshot.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpus import collect_row_counts, edge_case_rows, generate_text, table
from tests.support import SPLIT_SMALL_GROUPS

RANDOM = Random(4)
LENGTHS = {
    "like documents": [
        min(512, 1 + int(RANDOM.lognormvariate(4.3, 1))) for _ in range(3_000)
    ],
    "one size": [100] * 333,
    "just over half, and crumbs": [257] * 40 + [1] * 900,
    "one piece": [512],
}


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, monkeypatch, configure, name):
    monkeypatch.setattr("earshot.llm.tokenizing.MAX_REMEMBERED_WORDS", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        *edge_case_rows(5_000),
        (1, "It's <|endoftext|>x ΟΔΟΣ e \u0301 é 12\x1c3\x85y"),
        (2, "own \x01 marks\x01"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            expected[
                doc_id,
                piece_index,
                start,
                len(piece_ids := ids[start : start + 64]),
                piece_ids.tobytes(),
            ] += 1
    assert (
        collect_row_counts(
            tokenize_into_pieces(
                table(spark, rows), tokenizer_file(name), max_length=64, end_id=1
            )
        )
        == expected
    )


@pytest.mark.parametrize("case", LENGTHS)
def test_packing_is_contiguous_and_nearly_as_efficient_as_sequential_best_fit(
    spark, configure, case
):
    configure(SPLIT_SMALL_GROUPS)
    rows = [(index % 500 or None, length) for index, length in enumerate(LENGTHS[case])]
    packed = pack_best_fit(
        table(spark, rows, "doc_id length"), 512, key=["doc_id"]
    ).collect()
    assert Counter((row.doc_id, row.length, row.size) for row in packed) == Counter(
        (*row, "extra") for row in rows
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 512
    assert len(sequence_lengths) <= 1.005 * sequential_best_fit(LENGTHS[case], 512)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = table(spark, [(n, generate_text(n, 8 * n)) for n in range(5)])
    packed = pack_best_fit(
        tokenize_into_pieces(
            docs, tokenizer_file("word_bpe_49k.json"), max_length=64, end_id=1
        ),
        64,
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


@pytest.mark.parametrize("length", [None, 0, 513])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="between 1 and 512"):
        pack_best_fit(table(spark, [(1, length)], "doc_id length"), 512, key=["doc_id"])
