"""Approximate matching of many passages against a text, by q-gram filtering and banded alignment.

By the q-gram lemma, a passage of m characters that matches with k edits retains at least
m - q + 1 - k * q of its q-grams, and they lie on k + 1 adjacent diagonals. Shared q-grams are
therefore counted in overlapping diagonal bands, and only bands that reach this bound are aligned
(Rasmussen, Stoye and Myers, 2006). The filter has no false negatives within the edit budget.

Passages are substrings of items and may overlap. Each item's q-grams are indexed once and count
towards every passage that contains them.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from millrace.llm.batches import concat_ranges, sizes_to_offsets

_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 2**16
_PIECE_HITS = 2**21
_ALIGNED_AT_ONCE = 2**12


def build_alphanumeric_table() -> np.ndarray:
    """Build a lookup table of whether each code point is alphanumeric."""
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def normalise(text: str, alnum_table: np.ndarray) -> np.ndarray:
    """Return NFKC-normalised, case-folded code points, collapsing word separators to one space."""
    code_points = to_code_points(unicodedata.normalize("NFKC", text).casefold())
    is_alnum = alnum_table.take(code_points)
    keep_mask = is_alnum.copy()
    keep_mask[1:] |= is_alnum[:-1]
    normalised = np.where(is_alnum, code_points, _SPACE).compress(keep_mask)
    return (
        normalised[:-1] if len(normalised) and normalised[-1] == _SPACE else normalised
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def compute_banded_edit_distances(
    passages: np.ndarray, regions: np.ndarray, lengths: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return each passage's minimum edit distance to a substring of its region; -1 if over budget.

    Each matrix column holds one passage or region, and ``lengths`` gives the unpadded passage
    lengths. Alignments are restricted to diagonals 0 through ``len(regions) - len(passages)``.
    """
    width = len(regions) - len(passages) + 1
    distances = np.full(len(lengths), -1)
    active_ids = np.arange(len(lengths))
    costs = np.zeros((width, len(lengths)), np.min_scalar_type(len(regions) + 1))
    for row in range(len(passages)):
        deletion_costs = costs[1:] + 1
        costs += regions[row : row + width] != passages[row]
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for n_inserts in (1 << power for power in range((width - 1).bit_length())):
            np.minimum(
                costs[n_inserts:], costs[:-n_inserts] + n_inserts, out=costs[n_inserts:]
            )
        min_costs = costs.min(axis=0)
        in_budget = min_costs <= budgets
        finished, active = in_budget & (lengths == row + 1), in_budget & (
            lengths > row + 1
        )
        distances[active_ids[finished]] = min_costs[finished]
        n_active = np.count_nonzero(active)
        if not n_active:
            break
        if 2 * n_active <= len(active):
            state = passages, regions, lengths, budgets, active_ids, costs
            passages, regions, lengths, budgets, active_ids, costs = (
                array.compress(active, axis=-1) for array in state
            )
    return distances


class PassageIndex:
    """A hash index of the q-grams of normalised items, with an edit budget per passage.

    Each row of ``passages`` is (item index, offset, length). If it is omitted, each item is treated
    as a single passage.
    """

    def __init__(
        self,
        items: Sequence[str],
        budgets: Sequence[int],
        q: int,
        passages: np.ndarray | None = None,
    ) -> None:
        sizes = np.array([len(item) for item in items])
        if passages is None:
            passages = np.array(
                [(item_id, 0, size) for item_id, size in enumerate(sizes)]
            )
        self.q = q
        self.budgets = np.array(budgets, np.int32)
        self.owners, offsets, self.lengths = (
            column.astype(np.int32) for column in passages.T
        )
        starts = sizes_to_offsets(sizes)[self.owners] + offsets
        self.by_start = np.argsort(starts).astype(np.int32)
        self.sorted_starts = starts[self.by_start]
        self.characters = to_code_points("".join(items))
        self.needed = self.lengths - q + 1 - q * self.budgets
        if self.needed.min() < 1:
            raise ValueError("an edit budget leaves no q-gram to find its passage by")
        self.least_needed = int(self.needed.min())
        # Diagonals are binned into lanes. Any k + 1 adjacent diagonals fit in a two-lane band.
        self.lane_width = max(int(self.budgets.max()), 1)
        self.reach = int((self.lengths + self.budgets).max())
        self.band_step = len(self.characters) + 2 * self.reach

        qgram_counts = sizes - q + 1
        self.slot_bits = min(int(qgram_counts.sum()).bit_length() + 4, 23)
        positions = concat_ranges(sizes_to_offsets(sizes), qgram_counts)
        slots = self._slots(self.characters)[positions]
        self.positions = positions[np.argsort(slots)].astype(np.int32)
        counts = np.bincount(slots, minlength=2**self.slot_bits)
        self.occupied = counts > 0
        self.bounds = np.append(0, np.cumsum(counts)).astype(np.int32)

    def search(self, text: np.ndarray) -> dict[int, int]:
        """Map the index of each passage found in a normalised text to its minimum edit distance."""
        matches: dict[int, int] = {}
        for chunk, text_positions, slots in self._pieces(text):
            candidates = self._candidates(self._hits(text_positions, slots))
            for start in range(0, len(candidates), _ALIGNED_AT_ONCE):
                batch = candidates[start : start + _ALIGNED_AT_ONCE]
                for passage_id, distance in self._aligned(batch, chunk):
                    matches[passage_id] = min(
                        distance, matches.get(passage_id, distance)
                    )
        return matches

    def _slots(self, text: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only cause false positives."""
        hashes, span = text, 1
        while span < self.q:
            step = min(span, self.q - span)
            factor = np.uint32(pow(int(_HASH_MULTIPLIER), span, 2**32))
            hashes = hashes[:-step] * factor + hashes[step:]
            span = span + step
        return hashes * _HASH_MULTIPLIER >> np.uint32(32 - self.slot_bits)

    def _pieces(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield overlapping chunks with a bounded hit count, plus their hit positions and slots."""
        if len(text) <= max(_CHUNK_CHARS, 4 * self.reach):
            slots = self._slots(text)
            text_positions = np.flatnonzero(self.occupied.take(slots))
            slots = slots[text_positions].astype(np.int64)
            n_hits = (self.bounds[slots + 1] - self.bounds[slots]).sum()
            if n_hits <= _PIECE_HITS or len(text) <= 4 * self.reach:
                yield text, text_positions, slots
                return
        middle = len(text) // 2
        yield from self._pieces(text[: middle + self.reach])
        yield from self._pieces(text[middle:])

    def _hits(self, text_positions: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Encode each hit in both its bands as band * ``band_step`` + item position, and sort."""
        starts = self.bounds[slots]
        sizes = self.bounds[slots + 1] - starts
        item_positions = self.positions[concat_ranges(starts, sizes)]
        lanes = (np.repeat(text_positions, sizes) - item_positions) // self.lane_width
        hits = lanes * self.band_step + item_positions
        return np.sort(np.concatenate([hits, hits - self.band_step]))

    def _candidates(self, hits: np.ndarray) -> np.ndarray:
        """Return the (passage index, start, band) rows that meet the shared q-gram threshold."""
        window_ends = hits[self.least_needed - 1 :]
        first_hits = np.flatnonzero(window_ends - hits[: len(window_ends)] < self.reach)
        if not len(first_hits):
            return np.empty((0, 3), np.int64)
        # Check each passage once per band, on the first hit at or after its start.
        bands, positions = np.divmod(hits[first_hits], self.band_step)
        gaps = np.where(
            first_hits > 0, hits[first_hits] - hits[first_hits - 1], self.reach
        )
        lows = np.searchsorted(
            self.sorted_starts, positions - gaps.clip(max=self.reach), "right"
        )
        counts = np.searchsorted(self.sorted_starts, positions, "right") - lows
        indices = concat_ranges(lows, counts)
        bands = np.repeat(bands, counts)
        passage_ids = self.by_start[indices]
        starts = self.sorted_starts[indices]
        last_qgrams = (
            bands * self.band_step + starts + self.lengths[passage_ids] - self.q
        )
        n_shared = np.searchsorted(hits, last_qgrams, "right") - np.repeat(
            first_hits, counts
        )
        return np.column_stack([passage_ids, starts, bands])[
            n_shared >= self.needed[passage_ids]
        ]

    def _aligned(
        self, candidates: np.ndarray, text: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Align candidates and return (passage index, edit distance) for those within budget."""
        passage_ids, starts, bands = candidates.T
        lengths = self.lengths[passage_ids]
        passages = self.characters.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        height = len(passages) + 2 * self.lane_width - 1
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(text, height), height)
        regions = np.ascontiguousarray(
            windows[height + starts + bands * self.lane_width].T
        )
        distances = compute_banded_edit_distances(
            passages, regions, lengths, self.budgets[passage_ids]
        )
        return zip(
            passage_ids[distances >= 0].tolist(), distances[distances >= 0].tolist()
        )
