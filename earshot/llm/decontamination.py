"""Benchmark items inside documents, found within an edit distance by the pigeonhole principle.

An item that may have ``k`` errors is cut into ``k + 1`` pieces, so every occurrence holds a piece
unchanged. Each exact hit of a piece is verified with Myers's bit-parallel distance (1999): first against a
few neighbouring pieces, then against the item (Navarro and Baeza-Yates, 1999). No occurrence is lost.

Texts and items are compared in lower case, with each run of characters that are not letters, marks or
digits read as one space.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce
from itertools import accumulate, islice
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size

from earshot.llm.frames import id_column, text_column
from earshot.llm.texts import decode_texts, merge_spans, make_text_udf
from earshot.operators.skew import hash_block_column
from earshot.sources.scratch import settled

Bits = TypeVar("Bits", int, np.ndarray)

LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, start: long, end: long>>"
LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

SPACE = ord(" ")
BMP_SIZE = 1 << 16
WORD_BITS, GROUP_PIECES = 64, 4
HITS_PER_BATCH = 1 << 14

# The first verification tells characters apart only by their remainder, which can only let more through.
FOLDED_ALPHABET = 128

# In these scripts no space tells where a word ends, so it may end anywhere.
UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.1,
    min_chars: int = 16,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """``doc_id, item_id, distance, start, end`` for each row and each item (``item_id, text``) that it holds.

    An item of ``n`` normalised characters may have ``floor(n * error_rate)`` edits. ``distance`` is the
    least there is, and the span is the first at that distance, in code points of the original text. Items
    under ``min_chars`` must occur without edits and as whole words. Those that are null, or empty once
    normalised, match nothing. Repeated items count once; repeated documents repeat; null ids are reported
    as they are.

    The items are searched in blocks of about ``block_chars`` characters, each in one pass over the
    documents and without a shuffle.
    """
    scans = _build_block_scanners(items, error_rate, min_chars, block_chars)
    found = (
        settled(docs.select(id_column(), inline(scan(text_column())))) for scan in scans
    )
    return reduce(lambda some, more: some.union(more), found)


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.1,
    min_chars: int = 16,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """The whole rows in which ``find_leaks`` finds no item."""
    for block, scan in enumerate(
        _build_block_scanners(items, error_rate, min_chars, block_chars)
    ):
        docs = (settled(docs) if block else docs).filter(size(scan(text_column())) == 0)
    return docs


def edit_distances(matches: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """After each character of a text, the least distance of a pattern to a substring that ends there.

    ``matches`` has, per character, a bit for each place of the pattern that holds it. Python integers
    serve one pattern of any length, and unsigned arrays many patterns of up to 64 characters.
    """
    last = length - 1
    every_place = (1 << last) | ((1 << last) - 1)
    rises = every_place
    falls = every_place & 0
    distance = length
    for equal in matches:
        unchanged = (((equal & rises) + rises) ^ rises) | equal | falls
        grows = falls | ~(unchanged | rises)
        shrinks = rises & unchanged
        distance = distance + ((grows >> last) & 1) - ((shrinks >> last) & 1)
        rises = ((shrinks << 1) | ~(unchanged | (grows << 1))) & every_place
        falls = (grows << 1) & unchanged & every_place
        yield distance


def _build_block_scanners(
    items: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> Iterator[Callable[[Column], Column]]:
    """For each block of items, a column function that lists those in a text."""
    if not 0 <= error_rate < 0.5:
        raise ValueError(
            f"error_rate must be at least 0 and below 0.5, not {error_rate}"
        )
    distinct = items.select(
        id_column("item_id"), text_column().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (distinct.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    for block in range(n_blocks):
        chosen = distinct.filter(
            (hash_block_column(n_blocks, "item_id", "text") == block)
            & (col("text") != "")
        )
        search = _LeakMatcher(
            [tuple(row) for row in chosen.collect()], error_rate, min_chars
        )
        yield make_text_udf(search.leaks, LEAKS_SCHEMA)


class _PieceIndex:
    """The pieces of a block of normalised items, and the groups of neighbouring pieces that are verified first.

    A group of ``g`` pieces may have ``g - 1`` errors. If every group had more, so would the item.
    """

    def __init__(self, items: list[tuple[int, str, int]]):
        owners = defaultdict(list)
        places = []
        self.groups = []
        for item, (_, text, budget) in enumerate(items):
            cuts = [len(text) * piece // (budget + 1) for piece in range(budget + 2)]
            per_group = max(
                1, min(GROUP_PIECES, WORD_BITS // math.ceil(len(text) / (budget + 1)))
            )
            for pieces in np.array_split(
                np.arange(budget + 1), math.ceil((budget + 1) / per_group)
            ):
                start = cuts[pieces[0]]
                for piece in pieces:
                    owners[text[cuts[piece] : cuts[piece + 1]]].append(len(places))
                    places.append(
                        (
                            item,
                            cuts[piece + 1],
                            len(self.groups),
                            cuts[piece + 1] - start,
                            len(pieces) - 1,
                        )
                    )
                self.groups.append(text[start : cuts[pieces[-1] + 1]][:WORD_BITS])
        self.places = np.array(places)
        self.lengths = np.array([len(group) for group in self.groups], np.uint64)
        self.masks = np.zeros((len(self.groups), FOLDED_ALPHABET), np.uint64)
        for masks, group in zip(self.masks, self.groups):
            for character, mask in _build_position_masks(group).items():
                masks[ord(character) % FOLDED_ALPHABET] |= mask
        self.automaton = ahocorasick.Automaton()
        for piece, owned in owners.items():
            self.automaton.add_word(piece, owned)
        self.automaton.make_automaton()

    def alignments(
        self, text: str, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """For each hit whose group verifies: the item, a position inside the hit, and where the item would start."""
        hits = (
            (last, place)
            for last, places in self.automaton.iter(text)
            for place in places
        )
        while some := list(islice(hits, HITS_PER_BATCH)):
            lasts, places = np.array(some).T
            items, into_item, groups, into_group, budgets = self.places[places].T
            starts, lengths = lasts + 1 - into_group - budgets, self.lengths[groups]
            steps = range(int(lengths.max()) + 2 * budgets.max())
            matches = (
                self.masks[
                    groups, codes.take(starts + step, mode="clip") % FOLDED_ALPHABET
                ]
                for step in steps
            )
            passed = reduce(np.minimum, edit_distances(matches, lengths)) <= budgets
            yield from zip(
                *(
                    values[passed].tolist()
                    for values in (items, lasts, lasts + 1 - into_item)
                )
            )


class _LeakMatcher:
    """A block of items. Its tables are built inside the task."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.raw_items = items
        self.error_rate = error_rate
        self.min_chars = max(1, min_chars)

    @cached_property
    def folding(self) -> np.ndarray:
        characters = map(chr, range(BMP_SIZE))
        return np.uint32(
            [
                ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else SPACE
                for c in characters
            ]
        )

    @cached_property
    def items(self) -> list[tuple[int, str, int]]:
        """The id, normalised text and error budget of each item that is not empty."""
        texts = (
            (item_id, self.normalised(text)[0].strip(" "))
            for item_id, text in self.raw_items
        )
        return [
            (i, text, 0 if self.is_short(text) else int(len(text) * self.error_rate))
            for i, text in texts
            if text
        ]

    @cached_property
    def pieces(self) -> _PieceIndex:
        return _PieceIndex(self.items)

    def is_short(self, pattern: str) -> bool:
        return len(pattern) < self.min_chars

    def normalised(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The text as it is compared, its code points, and the place of each in the original."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        codes = np.where(codes < BMP_SIZE, self.folding.take(codes, mode="clip"), codes)
        stays = codes != SPACE
        stays[1:] |= stays[:-1].copy()
        origins = np.flatnonzero(stays)
        codes = codes[origins]
        return codes.tobytes().decode("utf-32-le"), codes, origins

    def leaks(self, chunk: pa.Array) -> pa.Array:
        originals = decode_texts(chunk)
        text, codes, origins = self.normalised(" ".join(originals))
        offsets = [0, *accumulate(len(original) + 1 for original in originals)]
        bounds = np.searchsorted(origins, offsets)
        regions = defaultdict(set)
        for item, inside, start in (
            self.pieces.alignments(text, codes) if self.items else ()
        ):
            _, pattern, budget = self.items[item]
            if self.is_short(pattern) and (
                _splits_word(text, start) or _splits_word(text, start + len(pattern))
            ):
                continue
            doc = bounds.searchsorted(inside, "right") - 1
            end = min(start + len(pattern) + budget, bounds[doc + 1])
            regions[doc, item].add((max(start - budget, bounds[doc]), end))
        found = [[] for _ in originals]
        for (doc, item), spans in regions.items():
            item_id, pattern, budget = self.items[item]
            # The space that joins two texts belongs to neither.
            limit = origins.searchsorted(offsets[doc + 1] - 1)
            distance, end, start = min(
                _find_best_match(pattern, text, a, min(b, limit))
                for a, b in merge_spans(spans)
            )
            if distance <= budget:
                span = (
                    origins[start] - offsets[doc],
                    origins[end - 1] + 1 - offsets[doc],
                )
                found[doc].append((item_id, distance, *span))
        return pa.array(found, pa.list_(LEAK_TYPE))


def _splits_word(text: str, place: int) -> bool:
    return 0 < place < len(text) and all(
        unicodedata.category(character)[0] in "LMN"
        and not unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
        for character in text[place - 1 : place + 1]
    )


def _build_position_masks(pattern: str) -> dict[str, int]:
    masks = defaultdict(int)
    for place, character in enumerate(pattern):
        masks[character] |= 1 << place
    return masks


def _find_best_match(
    pattern: str, text: str, start: int, end: int
) -> tuple[int, int, int]:
    """The distance, end and start of the first closest occurrence within a region of a text."""

    def closest(sought: str, region: str) -> tuple[int, int]:
        distances = [
            len(sought),
            *edit_distances(
                map(_build_position_masks(sought).__getitem__, region), len(sought)
            ),
        ]
        return min(distances), distances.index(min(distances))

    distance, reached = closest(pattern, text[start:end])
    end = start + reached
    _, length = closest(
        pattern[::-1], text[max(start, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end, end - length
