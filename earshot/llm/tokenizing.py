"""Tokenize documents into length-limited pieces of token ids, using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from earshot.functions.batches import pack_records
from earshot.llm.frames import id_column, text_column
from earshot.llm.texts import chunk_slices, expand_counts, decode_texts

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

CHUNK_BYTES = 4 << 20
MAX_REMEMBERED_WORDS = 1 << 19
ENCODE_BATCH_BYTES = 1 << 13

# Per-call overhead equals the cost of one word, so uncached words are batched, each followed by a rare delimiter.
WORDS_PER_CALL, WORD_MARK = 32, "\x01"

# Word-by-word encoding is enabled only if it gives the same ids as whole-text encoding on this probe.
WHITESPACE_PROBE_TEXT = " It's  a\ttest:\n\n12 34 , x\r\n\vy\f-  - e \u0301 "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``max_length`` (the last may be shorter).

    Returns ``doc_id, piece, start, length, ids``, with the token ids packed as little-endian uint32.
    An empty text yields one piece with a single token. Duplicate rows and null document ids are preserved.
    ``tokenizer_file`` only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1, not {max_length}")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    texts_df = docs.select(id_column(), text_column().alias("text"))
    return texts_df.mapInArrow(
        partial(_pieces, broadcast_state, max_length, end_id), PIECES_SCHEMA
    )


class _Encoder:
    """Encoder that caches token ids per word if the tokenizer ignores whitespace, and encodes whole texts otherwise."""

    def __init__(self, vocabulary: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark_ids = self.tokenizer.encode(WORD_MARK, add_special_tokens=False).ids
        self.words = pa.array(list(dict.fromkeys(WHITESPACE_PROBE_TEXT.split())))
        self.word_ids = self._encode(self.words)
        whole_text_ids, per_word_ids = (
            self._encode(pa.array(texts)).flatten()
            for texts in ([WHITESPACE_PROBE_TEXT], WHITESPACE_PROBE_TEXT.split())
        )
        self.works_by_word = whole_text_ids.equals(per_word_ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the end offset of each text."""
        if not self.works_by_word:
            ids = self._encode(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pa.concat_arrays(
            [self.words, word_lists.flatten()]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [
                self.word_ids,
                self._encode_words(dict_encoded.dictionary[len(self.words) :]),
            ]
        )
        ids = word_ids.take(dict_encoded.indices[len(self.words) :])
        # Frequent words tend to appear early, so cache the first words seen.
        self.words, self.word_ids = (
            dict_encoded.dictionary[:MAX_REMEMBERED_WORDS],
            word_ids[:MAX_REMEMBERED_WORDS],
        )
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Falls back to encoding words individually if the delimiter ids are ambiguous."""
        batch_offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        delimited_batches = pa.ListArray.from_arrays(
            batch_offsets, pc.binary_join_element_wise(words, WORD_MARK, " ")
        )
        ids = self._encode(pc.binary_join(delimited_batches, " ")).flatten().to_numpy()
        delimiter_positions = np.flatnonzero(np.isin(ids, self.mark_ids))
        if len(delimiter_positions) != len(words):
            return self._encode(words)
        return pa.ListArray.from_arrays(
            np.append(0, delimiter_positions - np.arange(len(delimiter_positions))),
            np.delete(ids, delimiter_positions),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.uint32()))]
        for chunk in chunk_slices(texts, ENCODE_BATCH_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                decode_texts(texts[chunk]), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)


def _pieces(
    shared: Broadcast, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Broadcast values live as long as the Python worker, so later tasks reuse the encoder and its word cache.
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = _Encoder(state["vocabulary"])
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        ids, ends = state["encoder"](docs["text"])
        token_counts = np.diff(ends, prepend=0) + 1
        row_indices, piece_indices = expand_counts(-(-token_counts // max_length))
        starts = piece_indices * max_length
        lengths = np.minimum(token_counts[row_indices] - starts, max_length)
        packed_ids = pack_records(
            np.insert(ids, ends, end_id).astype("<u4", copy=False),
            np.cumsum(lengths) - lengths,
        )
        position_columns = {
            "piece": np.int32(piece_indices),
            "start": starts,
            "length": lengths,
        }
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(row_indices),
                **position_columns,
                "ids": packed_ids,
            }
        )
