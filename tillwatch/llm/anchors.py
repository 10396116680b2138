"""Content-based bucketing of sliding text windows using minimizers (Roberts et al., 2004).

A window's anchor is the minimum hash of its fixed-length substrings. Identical windows share an anchor
regardless of position. Most adjacent windows also share one, so they can be shuffled as a single run.

Frequent substrings get the lowest priority (Jain et al., 2020). A line shared by many documents therefore
anchors only the windows entirely within it, rather than every distinct window that contains it.
"""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import run_start_mask

SHORTEST_ANCHOR = 8

_WINDOWS_AT_ONCE = 1 << 14
_SLOT_BITS = 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``recurs`` flags runs in which the anchor repeats."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


class AnchorSelector:
    """Selects an anchor of ``anchor_length`` bytes for each sliding window of ``window`` bytes.

    Substrings that occur at least three times in ``sample`` are treated as frequent.
    Hash collisions can cause a few false positives.
    """

    def __init__(self, window: int, anchor_length: int, sample: np.ndarray):
        self.window = window
        self.choices = window - anchor_length + 1
        self._length = anchor_length
        self._is_common = np.zeros(1 << _SLOT_BITS, bool)
        if len(sample) >= anchor_length:
            hashes = np.sort(_substring_hashes(sample, anchor_length))
            self._is_common[_hash_slots(hashes[2:][hashes[2:] == hashes[:-2]])] = True

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Group the windows of the texts at ``offsets`` in ``data`` into runs. No window crosses a text boundary."""
        n_windows = max(0, len(data) - self.window + 1)
        boundaries = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        batches = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
        for batch_start in range(0, n_windows, _WINDOWS_AT_ONCE):
            hashes = _substring_hashes(
                data[batch_start : batch_start + _WINDOWS_AT_ONCE + self.window - 1],
                self._length,
            )
            hashes = (
                hashes >> 1
                | self._is_common.take(_hash_slots(hashes)).astype(np.uint64) << 63
            )
            anchors = _sliding_minimum(hashes, self.choices)
            is_start = run_start_mask(anchors)
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [batch_start, batch_start + len(anchors)]
                        )
                    )
                ]
                - batch_start
            ] = True
            ends_with_anchor = hashes[self.choices - 1 :] == anchors
            is_start[
                self._cuts(
                    np.flatnonzero(is_start),
                    np.flatnonzero(ends_with_anchor & ~is_start),
                )
            ] = True
            starts = np.flatnonzero(is_start)
            batches.append(
                (
                    batch_start + starts,
                    anchors[starts],
                    np.logical_or.reduceat(ends_with_anchor & ~is_start, starts),
                )
            )

        starts, anchors, recurs = map(np.concatenate, zip(*batches, strict=True))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        run_columns = (
            rows,
            starts - offsets[rows],
            np.diff(starts, append=n_windows),
            anchors.view(np.int64),
            recurs,
        )
        in_bounds = starts + self.window <= offsets[rows + 1]
        return AnchorRuns(*(column[in_bounds] for column in run_columns))

    def _cuts(self, starts: np.ndarray, recurrences: np.ndarray) -> np.ndarray:
        """Return split points at anchor recurrences, at most one per window-sized block of a run.

        Periodic text keeps the same anchor indefinitely. Splitting at recurrences breaks it into identical runs.
        """
        run_starts = starts[np.searchsorted(starts, recurrences) - 1]
        block_starts = recurrences - (recurrences - run_starts) % self.window
        return recurrences[run_start_mask(block_starts) & (block_starts > run_starts)]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from 8-byte hashes and combining them pairwise."""
    hashes = (
        np.ndarray(len(data) - SHORTEST_ANCHOR + 1, "<u8", data, strides=(1,))
        * _MULTIPLIER
    )
    span = SHORTEST_ANCHOR
    while step := min(span, length - span):
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= _MULTIPLIER
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
