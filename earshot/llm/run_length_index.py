"""Run-length compressed Burrows-Wheeler transform (BWT) index over a single task's block of byte strings.

The index stores one entry per BWT run, with the suffix array sampled at the end of each run (Gagie,
Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded space",
2020), and streams matching statistics from those entries (Boucher et al., "PHONI", 2021).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from earshot.functions.batches import find_runs

# The alphabet is an end-of-block sentinel, a string separator, then the byte values. Seven symbols fit in a sort key.
END, SEPARATOR, FIRST_BYTE = 0, 1, 2
SYMBOL_BITS, KEY_SYMBOLS = 9, 7


class Matches(NamedTuple):
    """Matching statistics for a set of positions in the block.

    For each position, holds its suffix array row, the position of the suffix in the preceding row
    (``partners``), and the length of their longest common prefix (LCP), capped at the window size.
    """

    positions: np.ndarray
    rows: np.ndarray
    partners: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """Index over the strings concatenated in ``data`` at offsets ``bounds``, each followed by one padding byte.

    Reports matches of up to ``window`` bytes. Every string must be at least that long.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        symbols = data.astype(np.uint16) + FIRST_BYTE
        symbols[bounds[1:] - 1] = SEPARATOR
        symbols[-1] = END
        self.window = window
        self.starts = bounds[:-1]
        self.keys = _pack_sort_keys(symbols)
        suffix_array, ranks = _build_suffix_array(self.keys)
        bwt = symbols[suffix_array - 1]
        self.run_starts, run_lengths = find_runs(bwt)
        runs_by_symbol = np.argsort(bwt[self.run_starts], kind="stable")
        end_samples = suffix_array[self.run_starts + run_lengths - 1]
        # LF mapping sends each run to ``targets``, directly after the mapped end of the previous run of its symbol.
        self.targets, self.samples_above = np.empty((2, len(runs_by_symbol)), np.int64)
        self.targets[runs_by_symbol] = (
            np.cumsum(run_lengths[runs_by_symbol]) - run_lengths[runs_by_symbol]
        )
        self.samples_above[runs_by_symbol] = np.roll(end_samples[runs_by_symbol], 1)
        last_windows = bounds[1:] - 1 - window
        predecessors = suffix_array[ranks[last_windows] - 1]
        self.entries = Matches(
            last_windows,
            ranks[last_windows],
            predecessors,
            self._shared(last_windows, predecessors),
        )

    def matching_statistics(self) -> Iterator[Matches]:
        """Yield matches for all strings in lockstep, moving one byte per step from the last full window to the first.

        Within a run, the match is extended by one byte. At the start of a run, it jumps to a sampled run end,
        which is the only case that requires comparing text.
        """
        matches, starts = self.entries, self.starts
        while len(starts):
            yield matches
            is_active = matches.positions > starts
            starts, positions, rows, predecessors, lengths = (
                values[is_active] for values in (starts, *matches)
            )
            run_idx = np.searchsorted(self.run_starts, rows, "right") - 1
            offset_in_run = rows - self.run_starts[run_idx]
            is_run_start = offset_in_run == 0
            predecessors = (
                np.where(is_run_start, self.samples_above[run_idx], predecessors) - 1
            ) % len(self.keys)
            lengths = np.minimum(lengths + 1, self.window)
            lengths[is_run_start] = self._shared(
                positions[is_run_start] - 1, predecessors[is_run_start]
            )
            matches = Matches(
                positions - 1,
                self.targets[run_idx] + offset_in_run,
                predecessors,
                lengths,
            )

    def _shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of distinct suffixes at ``a`` and ``b``, capped at the window size."""
        lengths = np.zeros(len(a), np.int64)
        pending = np.arange(len(a))
        place_values = 1 << SYMBOL_BITS * np.arange(KEY_SYMBOLS)
        for offset in range(0, self.window, KEY_SYMBOLS):
            if not len(pending):
                break
            diff_bits = self.keys[a[pending] + offset] ^ self.keys[b[pending] + offset]
            lengths[pending] += KEY_SYMBOLS - np.searchsorted(
                place_values, diff_bits, "right"
            )
            pending = pending[diff_bits == 0]
        return np.minimum(lengths, self.window)


def _pack_sort_keys(symbols: np.ndarray) -> np.ndarray:
    """Pack the ``KEY_SYMBOLS`` symbols starting at each position into an integer that preserves their sort order."""
    padded = np.pad(symbols, (0, KEY_SYMBOLS))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(KEY_SYMBOLS):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + len(keys)]
    return keys


def _build_suffix_array(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied."""
    n, prefix_length = len(keys), KEY_SYMBOLS
    ranks = np.empty(n, np.int64)
    tied_suffixes = np.arange(n)
    tied_rows = np.arange(n)
    while len(tied_suffixes):
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied_suffixes] = group_ranks = np.maximum.accumulate(
            tied_rows * is_boundary[:-1]
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_suffixes = tied_suffixes[still_tied]
        tied_rows = tied_rows[still_tied]
        keys = group_ranks[still_tied] * n + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty(n, np.int64)
    suffix_array[ranks] = np.arange(n)
    return suffix_array, ranks
