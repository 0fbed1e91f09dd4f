"""Approximate matching of word sequences using CGK embedding, bit-sampling LSH and exact verification.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step emits the
current word, and a hash of that word and the step number decides whether to advance. Walks over two similar
sequences diverge at an edit and tend to realign, so a small edit distance maps to a small Hamming distance.
Each LSH table hashes a few sampled coordinates of one embedding, and enough tables reach any target recall.

Walks rarely realign after many edits, so long items are indexed in pieces. Any copy within the edit rate
has at least one piece within that rate, and the whole item is verified around each matching piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from clickmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    batch_slices,
    random_odd_integers,
    concat_ranges,
)

_TOP_BIT = np.uint64(63)
_CELLS_PER_BATCH = 2**17
_TRIAL_WORDS = 1_000_000
_PIECE_WORDS = 80
_NO_WORD = np.uint64(0)

# (words removed, words added) for an insertion, a deletion and a substitution.
_EDITS = ((0, 1), (1, 0), (1, 1))


@dataclass(frozen=True)
class EditTolerance:
    """Allows up to ``edit_rate`` of an item's words to be inserted, deleted or substituted, at any item length.

    LSH tables of ``samples`` coordinates are added until they reach the target ``recall`` on trial copies
    with the maximum number of edits applied at random positions. Exact copies are always found.
    """

    edit_rate: float = 0.1
    recall: float = 0.95
    samples: int = 4

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be from 0 to 0.3, and recall between 0 and 1"
            )

    def edits_for(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.edit_rate + 1e-9).astype(np.int64)


def advance_walks(
    words: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Run one CGK step per hash multiplier, starting from ``positions``, and return the new walk positions."""
    positions = positions.copy()
    for multiplier in multipliers:
        moves = words.take(positions, mode="clip")
        moves *= multiplier
        moves >>= _TOP_BIT
        positions += moves.view(np.int64)
    return positions


class LshTable:
    """LSH table over one embedding of similar-length items, keyed on coordinates that every item's walk reaches."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        num_samples: int,
        rng: np.random.Generator,
    ):
        starts, ends = offsets[:-1], offsets[1:]
        self.coins = random_odd_integers(
            int(rng.integers(2**62)), 3 * int((ends - starts).min())
        )
        step_positions = [starts]
        while (
            len(step_positions) <= len(self.coins) and (step_positions[-1] < ends).all()
        ):
            step_positions.append(
                advance_walks(
                    words, step_positions[-1], self.coins[len(step_positions) - 1 :][:1]
                )
            )
        strata = np.array_split(
            np.arange(len(step_positions) - 1),
            min(num_samples, len(step_positions) - 1),
        )
        self.coordinates = [int(rng.choice(stratum)) for stratum in strata]
        self._lead_in = step_positions[self.coordinates[0]] - starts

        num_bits = max(14, (32 * len(starts)).bit_length())
        self._shift = np.uint64(64 - num_bits)
        self._is_prefix = np.zeros(2**num_bits, bool)
        keys = np.zeros(len(starts), np.uint64)
        for coordinate in self.coordinates:
            keys = keys * GOLDEN_GAMMA + words[step_positions[coordinate]]
            self._is_prefix[keys >> self._shift] = True
        self._items = np.argsort(keys)
        self._keys = keys[self._items]

    def _may_match(self, keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            self._is_prefix.take((keys >> self._shift).view(np.int64))
        )

    def collisions(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item indices and the start positions of the windows in ``words`` that hash to the same key.

        A window starts at every word. Its key depends only on its walk's position at the first sampled
        coordinate, so walks start there, one per word. A walk is pruned once its key prefix matches no item.
        """
        positions = origins = self._may_match(words)
        keys = words[positions]
        for previous, coordinate in zip(self.coordinates, self.coordinates[1:]):
            positions = advance_walks(words, positions, self.coins[previous:coordinate])
            keys = keys * GOLDEN_GAMMA + words.take(positions, mode="clip")
            active = self._may_match(keys)
            positions = positions[active]
            origins = origins[active]
            keys = keys[active]
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        for chunk in batch_slices(bucket_sizes, _CELLS_PER_BATCH):
            items = self._items[
                concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            yield items, np.repeat(origins[chunk], bucket_sizes[chunk]) - self._lead_in[
                items
            ]


def _apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    edited = words.tolist()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = (
            rng.integers(len(edited)),
            _EDITS[rng.integers(len(_EDITS))],
        )
        edited[pos : pos + num_removed] = rng.integers(
            2**64, size=num_added, dtype=np.uint64
        ).tolist()
    return edited


def _substring_edit_distances(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return each item's minimum edit distance to any substring of its window, which is a column of ``windows``."""
    distances = np.empty(len(starts), np.int32)
    insertion_costs = np.arange(len(windows) + 1, dtype=np.int32)[:, None]
    costs = np.zeros((len(windows) + 1, len(starts)), np.int32)
    for prefix_length in range(1, lengths.max() + 1):
        mismatches = windows != words.take(starts + prefix_length - 1, mode="clip")
        costs[1:] = np.minimum(costs[:-1] + mismatches, costs[1:] + 1)
        costs[0] = prefix_length
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
        distances[lengths == prefix_length] = costs[:, lengths == prefix_length].min(
            axis=0
        )
    return distances


class LengthBucket:
    """Items whose lengths are within a factor of two, indexed with enough LSH tables to reach the target recall."""

    def __init__(
        self, items: Sequence[np.ndarray], tolerance: EditTolerance, seed: int
    ):
        rng = np.random.default_rng(seed)
        self._lengths = np.array([len(item) for item in items])
        self._allowed = tolerance.edits_for(self._lengths)
        self._words, self._offsets = np.concatenate(items), lengths_to_offsets(
            self._lengths
        )

        source_items = np.resize(
            rng.permutation(len(items)),
            np.clip(_TRIAL_WORDS // len(items[0]), 200, 2_000),
        )
        trials = [
            _apply_random_edits(items[item], self._allowed[item], rng)
            for item in source_items
        ]
        trial_words = np.array([word for trial in trials for word in trial], np.uint64)
        trial_offsets = lengths_to_offsets([len(trial) for trial in trials])
        is_found = np.zeros(len(trials), bool)
        self.tables: list[LshTable] = []
        while is_found.mean() < tolerance.recall:
            self.tables.append(
                LshTable(self._words, self._offsets, tolerance.samples, rng)
            )
            for trial_indices, matched_items, *_ in self._verified(
                self.tables[-1:], trial_words, trial_offsets
            ):
                is_found[
                    trial_indices[source_items[trial_indices] == matched_items]
                ] = True

    def _candidates(
        self, tables: Sequence[LshTable], words: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate (window start, item) pairs, each packed into one integer and deduplicated per batch."""
        buffer = []
        for table in tables:
            for items, starts in table.collisions(words):
                buffer.append(starts * len(self._lengths) + items)
                if sum(map(len, buffer)) >= _CELLS_PER_BATCH:
                    yield np.unique(np.concatenate(buffer))
                    buffer = []
        if buffer:
            yield np.unique(np.concatenate(buffer))

    def _verified(
        self, tables: Sequence[LshTable], words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        margin = 2 * int(self._allowed.max())
        window_offsets = np.arange(-margin, self._lengths.max() + margin)[:, None]
        batch_size = max(1, _CELLS_PER_BATCH // len(window_offsets))
        for candidates in self._candidates(tables, words):
            for batch_start in range(0, len(candidates), batch_size):
                starts, items = np.divmod(
                    candidates[batch_start : batch_start + batch_size],
                    len(self._lengths),
                )
                midpoints = np.clip(
                    starts + self._lengths[items] // 2, 0, len(words) - 1
                )
                text_indices = np.searchsorted(offsets, midpoints, side="right") - 1
                positions = starts + window_offsets
                in_bounds = (positions >= offsets[text_indices]) & (
                    positions < offsets[text_indices + 1]
                )
                windows = np.where(
                    in_bounds, words.take(positions, mode="clip"), _NO_WORD
                )
                distances = _substring_edit_distances(
                    self._words, self._offsets[items], self._lengths[items], windows
                )
                is_match = distances <= self._allowed[items]
                yield text_indices[is_match], items[is_match], distances[
                    is_match
                ], starts[is_match]

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        return self._verified(self.tables, words, offsets)


class EditIndex:
    """Reusable edit-distance search index over items given as word hashes and offsets. Empty items never match."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, tolerance: EditTolerance
    ):
        self._words = words
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._allowed = tolerance.edits_for(self._lengths)
        piece_counts = np.maximum(1, -(-self._lengths // _PIECE_WORDS))
        self._item_of = np.repeat(np.arange(len(piece_counts)), piece_counts)
        items = np.split(words, offsets[1:-1])
        pieces = [
            piece
            for item, count in zip(items, piece_counts)
            for piece in np.array_split(item, count)
        ]
        bucket_ids = np.array([len(piece).bit_length() for piece in pieces])
        self.classes: list[tuple[np.ndarray, LengthBucket]] = []
        for bucket_id in np.unique(bucket_ids[bucket_ids > 0]):
            members = np.flatnonzero(bucket_ids == bucket_id)
            self.classes.append(
                (
                    members,
                    LengthBucket(
                        [pieces[member] for member in members], tolerance, bucket_id
                    ),
                )
            )

    def _distance_around(
        self, item: int, text: np.ndarray, positions: np.ndarray
    ) -> int:
        """Return the item's minimum edit distance near the sorted piece ``positions``, capped at its edit limit + 1."""
        start = self._starts[item]
        length = self._lengths[item]
        max_edits = self._allowed[item]
        # An LSH collision gives only the approximate position of a piece.
        radius = length + max_edits + 2 * _PIECE_WORDS
        min_edits = max_edits + 1
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
        ):
            window = text[max(0, cluster[0] - radius) : cluster[-1] + radius]
            # Each word missing from the window costs an edit. This cheap lower bound prunes most partial matches.
            if (
                np.isin(self._words[start : start + length], window, invert=True).sum()
                < min_edits
            ):
                min_edits = min(
                    min_edits,
                    *_substring_edit_distances(
                        self._words, start[None], length[None], window[:, None]
                    ),
                )
        return min_edits

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of text indices, matched item indices and edit distances. (text, item) pairs may repeat."""
        piece_positions = defaultdict(set)
        for members, bucket in self.classes if len(words) else ():
            for text_indices, pieces, distances, starts in bucket.matches(
                words, offsets
            ):
                items = self._item_of[members[pieces]]
                is_unsplit = self._lengths[items] <= _PIECE_WORDS
                yield text_indices[is_unsplit], items[is_unsplit], distances[is_unsplit]
                for text, item, start in zip(
                    text_indices[~is_unsplit], items[~is_unsplit], starts[~is_unsplit]
                ):
                    piece_positions[text, item].add(start - offsets[text])
        for (text, item), positions in piece_positions.items():
            distance = self._distance_around(
                item,
                words[offsets[text] : offsets[text + 1]],
                np.array(sorted(positions)),
            )
            if distance <= self._allowed[item]:
                yield np.array([text]), np.array([item]), np.array([distance], np.int32)
