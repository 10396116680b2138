"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes is ranked in advance. The difference cover guarantees that, for any two
suffixes, some offset smaller than the period moves both to sampled positions. Suffixes that match for a
full period can therefore be compared with a rank lookup, regardless of their common prefix length. These
cheap comparisons allow the suffix array to be built bucket by bucket without holding all of it in memory.
"""

from collections.abc import Iterator

import numpy as np

from tillwatch.llm.arrays import run_start_mask

# Difference cover: every residue modulo PERIOD is the difference of two elements of COVER.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_SAMPLES_PER_SPLITTER = 64


def _compute_cover_offsets() -> np.ndarray:
    """For each pair of residues, compute the smallest offset that moves both into the cover."""
    in_cover = np.isin(
        np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
    )
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_COVER_OFFSETS = _compute_cover_offsets()
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def substring_view(data: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of all ``length``-byte substrings, indexed by start offset and compared bytewise."""
    return np.ndarray(max(0, len(data) - length + 1), f"S{length}", data, strides=(1,))


class SuffixSorter:
    """Sorts suffixes of one block of text."""

    def __init__(self, text: bytes):
        n_periods = len(text) // PERIOD + 2
        self._heads = substring_view(
            text.ljust((n_periods + 1) * PERIOD, b"\0"), PERIOD
        )
        self._ranks = self._rank_sample(
            (np.arange(n_periods)[:, None] * PERIOD + COVER).ravel(), len(text)
        )

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start offsets in consecutive buckets of at most ``bucket_size``."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            sample = self._sort(bucket[:: max(1, len(bucket) // _SAMPLES_PER_SPLITTER)])
            chunks = (
                bucket[start : start + bucket_size]
                for start in range(0, len(bucket), bucket_size)
            )
            below_pivot = np.concatenate(
                [self._precede(chunk, sample[[len(sample) // 2]]) for chunk in chunks]
            )
            stack += [bucket[~below_pivot], bucket[below_pivot]]

    def _rank_sample(self, starts: np.ndarray, text_length: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Offsets past the end rank lowest, largest offset first."""
        ranks = text_length - 1 - starts
        prefixes = self._heads[starts[starts < text_length]]
        tied = np.argsort(prefixes, kind="stable")
        positions = np.arange(len(tied))
        is_run_start = run_start_mask(prefixes[tied])
        step = len(COVER)
        while len(tied):
            ranks[tied] = np.maximum.accumulate(np.where(is_run_start, positions, 0))
            is_tied = _in_non_singleton_run(is_run_start)
            tied = tied[is_tied]
            positions = positions[is_tied]
            keys = (ranks[tied] << 32) + ranks[np.minimum(tied + step, len(ranks) - 1)]
            order = np.argsort(keys, kind="stable")
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            step = 2 * step
        return ranks

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break ties with a vectorized quicksort on the sample ranks."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        is_run_start = run_start_mask(prefixes[order])
        positions = np.arange(len(suffixes))
        rng = np.random.default_rng(0)
        while (is_tied := _in_non_singleton_run(is_run_start)).any():
            positions = positions[is_tied]
            is_run_start = is_run_start[is_tied]
            tied = suffixes[positions]
            run_ids = np.cumsum(is_run_start) - 1
            run_starts = np.flatnonzero(is_run_start)
            pivots = tied[
                rng.integers(run_starts, np.append(run_starts[1:], len(tied)))
            ][run_ids]
            keys = 3 * run_ids + np.sign(self._rank_difference(tied, pivots))
            order = np.argsort(keys, kind="stable")
            suffixes[positions], is_run_start = tied[order], run_start_mask(keys[order])
        return suffixes

    def _precede(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_prefixes = self._heads[left]
        right_prefixes = self._heads[right]
        return (left_prefixes < right_prefixes) | (left_prefixes == right_prefixes) & (
            self._rank_difference(left, right) < 0
        )

    def _rank_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first ``PERIOD`` bytes match. The result is negative where ``left`` sorts first."""
        offsets = _COVER_OFFSETS[left % PERIOD, right % PERIOD]
        return self._rank_at(left + offsets) - self._rank_at(right + offsets)

    def _rank_at(self, starts: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(starts, PERIOD)
        return self._ranks[periods * len(COVER) + _COVER_INDEX[residues]]


def _in_non_singleton_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run longer than one."""
    return ~(is_run_start & np.append(is_run_start[1:], True))
