"""Secret detection in text, using three fixed regex patterns and a conditional random field (CRF) tagger.

The CRF assigns BIO (begin, inside, outside) tags to tokens based on their shape, their context and the
file type. Corpora are unlabeled, so it is trained on a corpus sample that is weakly labeled by the regex
patterns and augmented with synthetic secrets and hard negatives.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from earshot.llm.crf import BEGIN, INSIDE, OUTSIDE, PADDING, Chain
from earshot.llm.frames import id_column, text_column
from earshot.llm.secret_examples import generate_hard_negative, generate_secret
from earshot.llm.texts import (
    LOWER_CASE,
    NON_ASCII,
    WHITE_SPACE,
    build_byte_class_table,
    decode_texts,
    concat_texts,
    merge_spans,
    mixed,
    parts_between,
    span_hashes,
    find_true_runs,
    make_text_udf,
)

# Maps each kind to its regex, whose capture group is the secret value, and the value's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGER_KIND = "tagged"
KINDS = [*PATTERNS, TAGGER_KIND]

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)

FEATURE_BITS = 18
EXCERPT_TOKENS, EXCERPTS_PER_TEXT = 24, 8
N_SYNTHETIC_FILES = 500

# Byte class flags. A token is a run of bytes from the first four classes.
LOWER, UPPER, DIGIT, FOREIGN, NOT_HEX, SPACE, ASSIGNMENT = (
    1 << bit for bit in range(7)
)
TOKEN_CHAR_MASK = LOWER | UPPER | DIGIT | FOREIGN
CLASS_BITS = build_byte_class_table(
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    NON_ASCII,
    bytes(set(string.ascii_letters.encode()) - set(string.hexdigits.encode())),
    WHITE_SPACE,
    b"=:",
)
SIZE_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48], np.arange(49), "right"
)


class Span(NamedTuple):
    """A detected secret, in code point offsets. Assignment spans include the key name; others cover only the value."""

    kind: str
    start: int
    end: int
    value_start: int

    @property
    def value(self) -> tuple[int, int]:
        """The start and end offsets of the secret value to redact."""
        return self.value_start, self.end


@dataclass(frozen=True)
class SecretScanner:
    """A fitted secret tagger. Rows are scanned independently, so ids and duplicate rows do not affect the result."""

    chain: Chain

    def spans(self, text: Column) -> Column:
        """Return detected secrets as an array of ``Span`` structs, sorted by start and kind. Empty for null text.

        All regex matches are included. A CRF span is added unless a regex match already covers it.
        """
        schema = (
            "array<struct<kind: string, start: long, end: long, value_start: long>>"
        )
        return make_text_udf(
            lambda texts: pa.array(self.find(decode_texts(texts)), SPANS_TYPE), schema
        )(text)

    def redacted(self, text: Column, placeholder: str = "[SECRET]") -> Column:
        """Replace each contiguous run of secret values with one placeholder, preserving key names and nulls."""

        def redact_chunk(chunk: pa.Array) -> pa.Array:
            texts = decode_texts(chunk)
            merged_spans = (
                merge_spans(span.value for span in spans) for spans in self.find(texts)
            )
            return pa.array(
                [
                    placeholder.join(parts)
                    for parts in map(parts_between, texts, merged_spans)
                ],
                pa.string(),
            )

        return when(text.isNotNull(), make_text_udf(redact_chunk, "string")(text))

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Detect secrets in a small in-memory batch of texts, with the same results as ``spans``."""
        tokens = _Tokens(texts)
        pattern_spans = find_pattern_spans(texts)
        tagged_spans = [[] for _ in texts]
        for row, start, end in tokens.spans(
            self.chain.decode(tokens.features(), tokens.is_first)
        ):
            padding = texts[row][end : end + 2]
            tagged_spans[row].append(
                Span(
                    TAGGER_KIND,
                    start,
                    end + len(padding) - len(padding.lstrip("=")),
                    start,
                )
            )
        return [
            (
                list(_drop_covered_spans(_sort_spans(matched + tagged)))
                if tagged
                else matched
            )
            for matched, tagged in zip(pattern_spans, tagged_spans)
        ]


def fit(docs: DataFrame, *, max_docs: int = 300, seed: int = 42) -> SecretScanner:
    """Train a scanner on short excerpts from a seeded sample of up to ``max_docs`` documents, plus synthetic files.

    If ``docs`` is empty, only the synthetic files are used.
    """
    texts_df = docs.select(id_column(), text_column().alias("text"))
    sample_key = pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**53)) / 2**53
    candidates_df = texts_df.filter(sample_key * docs.count() < 2 * max_docs)
    example_udf = make_text_udf(
        lambda chunk: pa.array(
            map(partial(_build_training_example, seed), decode_texts(chunk)),
            pa.binary(),
        ),
        "binary",
    )
    sample_df = (
        candidates_df.select(
            sample_key.alias("draw"), example_udf(col("text")).alias("lesson")
        )
        .orderBy("draw")
        .limit(max_docs)
    )
    examples = [row.lesson for row in sample_df.collect()] + [
        _build_training_example(seed + file_index, "")
        for file_index in range(N_SYNTHETIC_FILES)
    ]
    n_columns = 1 + sum(1 for _ in _Tokens([""]).features())
    columns = (
        np.frombuffer(b"".join(examples), np.int32)
        .reshape(-1, EXCERPT_TOKENS, n_columns)
        .T
    )
    return SecretScanner(
        Chain.fit(columns[1:], np.ascontiguousarray(columns[0]), 1 << FEATURE_BITS)
    )


def find_pattern_spans(texts: list[str]) -> list[list[Span]]:
    """Return, per text, each pattern's leftmost non-overlapping matches whose value meets the minimum length."""
    spans_by_row = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            matches = (
                match
                for match in re.finditer(pattern, texts[row], re.ASCII)
                if len(match[1]) >= min_length
            )
            spans_by_row[row] += [
                Span(kind, *match.span(), match.start(1)) for match in matches
            ]
    return [_sort_spans(spans) for spans in spans_by_row]


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _drop_covered_spans(sorted_spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted_spans:
        if span.kind != TAGGER_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


class _Tokens:
    """The alphanumeric tokens of a batch of texts, stored as byte offsets into the concatenated texts."""

    def __init__(self, texts: list[str]):
        self.data, self.bounds = concat_texts([text.encode() for text in texts])
        self.classes = CLASS_BITS.take(self.data)
        # Split tokens at ASCII/non-ASCII boundaries, since some scripts put no whitespace around a key.
        ascii_runs, non_ascii_runs = (
            find_true_runs((self.classes & mask) != 0)
            for mask in (TOKEN_CHAR_MASK ^ FOREIGN, FOREIGN)
        )
        self.starts, self.ends = (
            np.sort(np.concatenate(offsets), kind="stable")
            for offsets in zip(ascii_runs, non_ascii_runs)
        )
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.is_first = np.diff(self.rows, prepend=-1) != 0
        self.is_last = np.roll(self.is_first, -1)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of hashed token features per template. Features never cross text boundaries."""
        starts = self.starts
        ends = self.ends
        classes = self.classes
        word_hashes = span_hashes(LOWER_CASE.take(self.data), starts, ends)
        gap_ends = np.where(
            self.is_last, self.bounds[self.rows + 1], np.roll(starts, -1)
        )
        next_gap_hashes = span_hashes(self.data, ends, gap_ends)
        prev_gap_hashes = self._previous(next_gap_hashes)
        prev_word_hashes = self._previous(word_hashes)
        classes_with_gap = np.bitwise_or.reduceat(classes, starts)
        token_classes = classes_with_gap & (TOKEN_CHAR_MASK | NOT_HEX)
        shape = token_classes + 32 * _size_bucket(ends - starts)
        char_classes = classes & TOKEN_CHAR_MASK
        transitions = _size_bucket(
            np.add.reduceat(
                (char_classes[:-1] & ~char_classes[1:]) != 0, starts, dtype=np.int32
            )
        )
        # A cluster is a whitespace-delimited run of tokens, such as an address or a key containing punctuation.
        continues_cluster = self._previous((classes_with_gap & SPACE) == 0)
        cluster_starts = np.flatnonzero(~continues_cluster)
        cluster_ids = np.cumsum(~continues_cluster) - 1
        cluster_shapes = np.bitwise_or.reduceat(
            token_classes, cluster_starts
        ) + 32 * _size_bucket(np.add.reduceat(transitions, cluster_starts))
        assignment_counts = np.bincount(
            self.rows,
            ((classes_with_gap & ASSIGNMENT) != 0) & ~self.is_last,
            len(self.counts),
        )
        file_types = 2 * (assignment_counts > 0.05 * self.counts) + (self.counts > 100)
        templates = [
            (shape,),
            (token_classes, transitions),
            (cluster_shapes[cluster_ids], continues_cluster),
            (
                span_hashes(self.data, starts, np.minimum(ends, starts + 4)),
                ends - starts > 12,
            ),
            (word_hashes, next_gap_hashes),
            (prev_gap_hashes,),
            (next_gap_hashes,),
            (prev_word_hashes, prev_gap_hashes),
            (prev_word_hashes, token_classes),
            (self._previous(prev_word_hashes), token_classes),
            (self._previous(shape), continues_cluster),
            (self._next(shape), next_gap_hashes),
            (self._next(word_hashes),),
            (file_types[self.rows], token_classes),
        ]
        for template_id, parts in enumerate(templates):
            yield (mixed(*parts, template_id) >> (64 - FEATURE_BITS)).view(np.int64)

    def spans(self, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Convert BIO tags to ``(row, start, end)`` spans, with offsets in code points."""
        is_secret = tags != OUTSIDE
        continues_span = (tags == INSIDE) & self._previous(is_secret)
        first_tokens = np.flatnonzero(is_secret & ~continues_span)
        last_tokens = np.flatnonzero(is_secret & ~self._next(continues_span))
        rows = self.rows[first_tokens]
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        byte_offsets = (
            self.bounds[rows],
            self.starts[first_tokens],
            self.ends[last_tokens],
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in byte_offsets
        )
        return zip(
            rows.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~self.is_first

    def _next(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1) * ~self.is_last


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    return SIZE_BUCKETS.take(sizes, mode="clip")


def _inject_examples(rng: Random, text: str) -> list[str]:
    """Inject a synthetic secret and hard negatives into a text, returning alternating non-secret and secret parts."""
    known_spans = merge_spans(span.value for span in find_pattern_spans([text])[0])
    plain_parts = parts_between(text, known_spans)
    parts = [
        part
        for plain, (start, end) in zip(plain_parts, known_spans)
        for part in (plain, text[start:end])
    ]
    words = plain_parts[-1].split(" ")
    insert_index = rng.randrange(len(words) + 1)
    prefix, secret, suffix = generate_secret(rng)
    left_context = [
        " ".join(words[:insert_index]),
        *(generate_hard_negative(rng) for _ in range(rng.randrange(3))),
    ]
    right_context = [
        *(generate_hard_negative(rng) for _ in range(rng.randrange(3))),
        " ".join(words[insert_index:]),
    ]
    left_context = "".join(
        part + rng.choice([" ", " ", "\n", ". ", ", "]) for part in left_context if part
    )
    right_context = "".join(
        rng.choice([" ", " ", "\n", ". ", ", "]) + part
        for part in right_context
        if part
    )
    return [
        *parts,
        " " * bool(parts) + left_context + prefix,
        secret,
        suffix + right_context,
    ]


def _build_training_example(seed: int, text: str) -> bytes:
    """Sample excerpts around secrets and at random positions, serialized as one int32 row of tag and features per token."""
    rng = Random(f"{seed} {text}")
    parts = _inject_examples(rng, text)
    tokens = _Tokens(["".join(parts)])
    part_boundaries = list(accumulate(len(part.encode()) for part in parts))[:-1]
    secret_ranges = [
        (start, end)
        for start, end in np.searchsorted(tokens.starts, part_boundaries).reshape(-1, 2)
        if start < end
    ]
    tags = np.full(len(tokens.starts), OUTSIDE)
    for start, end in secret_ranges:
        tags[start], tags[start + 1 : end] = BEGIN, INSIDE
    candidate_starts = [
        start - rng.randint(4, EXCERPT_TOKENS // 2)
        for start, _ in secret_ranges[-EXCERPTS_PER_TEXT // 2 :]
    ]
    candidate_starts += [
        rng.randrange(len(tags))
        for _ in range(min(EXCERPTS_PER_TEXT // 2, len(tags) // 50))
    ]
    excerpt_starts = [
        max(0, position)
        for position in candidate_starts
        if tags[max(0, position)] != INSIDE
    ]
    token_indices = (
        np.array(excerpt_starts, np.int64)[:, None] + np.arange(EXCERPT_TOKENS)
    ).ravel()
    matrix = np.column_stack(
        [
            column.take(token_indices, mode="clip")
            for column in (tags, *tokens.features())
        ]
    )
    matrix[token_indices >= len(tags), 0] = PADDING
    return matrix.astype(np.int32).tobytes()
