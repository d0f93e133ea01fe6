"""Task-local fuzzy matching of word sequences, using locality-sensitive hashing (LSH) for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step
emits the current word, and a random bit derived from the step and the word decides whether to advance.
Two walks misaligned by an edit resynchronize, so a small edit distance maps to a small Hamming
distance. Each hash table samples a few steps of one walk. Using enough tables makes false negatives
unlikely, and every candidate is then verified by its exact edit distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dustline.llm import text
from dustline.llm.text import Words

SAMPLED_STEPS = 3

_SIZE_RATIO = 1.25
_TABLES_PER_ROUND = 16
_MAX_TABLES = 4_096
_NUM_TRIALS = 2_000
_MAX_BATCH_CELLS = 1 << 20
_PREFILTER_NGRAM_SIZES = (2, 3)
_PREFILTER_SPARSITY = 32
_PAD_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class Walks:
    """CGK hash functions for windows of ``size`` words: each table's per-step random coins and sampled steps."""

    size: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, size: int, num_tables: int, rng: np.random.Generator) -> "Walks":
        # A walk advances with probability 1/2, so on average it needs this many steps to cover the window.
        num_steps = 2 * size
        coins, multipliers = rng.integers(
            1 << 64, size=(2, num_steps, num_tables), dtype=np.uint64
        ) | np.uint64(1)
        is_sampled = rng.random((num_steps, num_tables)).argsort(axis=0) < SAMPLED_STEPS
        return cls(size, coins, multipliers * is_sampled)

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute an LSH key per table and window by hashing the words emitted at the sampled steps.

        Windows are right-padded. A key of 0 means that only padding was sampled.
        """
        windows = _slice_and_pad(
            words, starts, np.minimum(ends, starts + self.size), 2 * self.size
        ).ravel()
        positions = np.tile(
            np.arange(len(starts)) * 2 * self.size, (self.coins.shape[1], 1)
        )
        keys, word = np.zeros((2, *positions.shape), np.uint64)
        for coins, samples in zip(self.coins, self.samples):
            windows.take(positions, out=word, mode="wrap")
            for table in samples.nonzero()[0]:
                keys[table] += word[table] * samples[table]
            word *= coins[:, None]
            word >>= 63
            positions += word.view(np.int64)
        return keys


@dataclass(frozen=True)
class LengthBucketIndex:
    """LSH tables for items of similar length, with the item keys sorted in ascending order.

    One edit changes at most q of an item's q-grams. A window can therefore start a match only if, for
    each prefilter size q, at least ``least_grams`` of the q-grams in the next ``reach`` words occur in
    the bucket's items. All other windows can be skipped without losing a match.
    """

    walks: Walks
    keys: np.ndarray
    items: np.ndarray
    reach: int
    least_grams: list[int]


@dataclass(frozen=True)
class EditIndex:
    """Fuzzy match index that stores each item's word hashes and maximum word-level edit distance.

    ``screen`` is the q-gram prefilter: one byte per q-gram hash, holding a bitmask of the length
    buckets that contain it.
    """

    words: np.ndarray
    offsets: np.ndarray
    max_edits: np.ndarray
    screen: np.ndarray
    classes: list[LengthBucketIndex]

    @classmethod
    def build(
        cls, items: pa.LargeStringArray, edit_share: float, recall: float, seed: int = 0
    ) -> "EditIndex":
        """Build the index. Every item must contain at least one word."""
        tokens = Words.normalized(items)
        words = tokens.hashes()
        offsets = tokens.offsets
        lengths = tokens.counts
        max_edits = np.floor(edit_share * lengths + 1e-9).astype(np.int64)
        _, buckets = np.unique(
            (np.log(lengths) / math.log(_SIZE_RATIO)).astype(int), return_inverse=True
        )
        masks = np.zeros(1 << (_PREFILTER_SPARSITY * len(words)).bit_length(), np.uint8)
        item_idx = tokens.owners
        for q in _PREFILTER_NGRAM_SIZES:
            ngrams, pos = text.hash_ngrams(words, item_idx, q)
            np.bitwise_or.at(
                masks,
                ngrams.view(np.int64) & len(masks) - 1,
                _length_bucket_bit(buckets[item_idx[pos]]),
            )
        index = cls(words, offsets, max_edits, masks, [])
        rng = np.random.default_rng(seed)
        for bucket_id in np.unique(buckets):
            index.classes.append(
                index._size_class(np.flatnonzero(buckets == bucket_id), recall, rng)
            )
        return index

    def matches(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the best match found per text and item, as rows of (text, item, edits, first word, end word)."""
        tokens = Words.normalized(texts)
        words = tokens.hashes()
        results = [np.zeros((0, 5), np.int64)]
        for bucket, starts, items in self._collisions(tokens, words):
            text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
            # Neighboring windows that collide with the same item are verified together.
            stride = bucket.reach // 2 + 1
            aligned_starts = (starts - tokens.offsets[text_idx]) // stride * stride
            candidates = np.unique(
                (tokens.offsets[text_idx] + aligned_starts) * len(self.max_edits)
                + items
            )
            for batch in _iter_batches(candidates, 2 * bucket.reach):
                results.append(
                    self._verified(
                        tokens, words, *np.divmod(batch, len(self.max_edits)), stride
                    )
                )
        rows = np.concatenate(results)
        rows = rows[np.lexsort(rows.T[::-1])]
        return rows[np.diff(rows[:, :2], axis=0, prepend=-1).any(axis=1)]

    def _size_class(
        self, items: np.ndarray, recall: float, rng: np.random.Generator
    ) -> LengthBucketIndex:
        starts = self.offsets[items]
        ends = self.offsets[items + 1]
        max_edits = self.max_edits[items]
        walks = self._enough_walks(items, recall, rng)
        keys = walks.keys(self.words, starts, ends).ravel()
        order = np.argsort(keys)[np.count_nonzero(keys == 0) :]
        min_ngrams = [
            int((ends - starts - q + 1 - q * max_edits).min())
            for q in _PREFILTER_NGRAM_SIZES
        ]
        max_span = int((ends - starts + max_edits).max())
        return LengthBucketIndex(
            walks,
            keys[order],
            items[order % len(items)].astype(np.int32),
            max_span,
            min_ngrams,
        )

    def _enough_walks(
        self, items: np.ndarray, recall: float, rng: np.random.Generator
    ) -> Walks:
        """Add hash tables until they reach ``recall`` on synthetic variants with the maximum number of edits."""
        sample = rng.choice(items, _NUM_TRIALS)
        starts = self.offsets[sample]
        ends = self.offsets[sample + 1]
        variants = [
            _apply_random_edits(self.words[a:b], edits, rng)
            for a, b, edits in zip(starts, ends, self.max_edits[sample])
        ]
        edited_words = np.concatenate(variants)
        offsets = text.counts_to_offsets(np.array([len(v) for v in variants]))
        size = int(np.diff(self.offsets)[items].max())
        rounds, missed = [], np.arange(_NUM_TRIALS)
        while len(missed) > (1 - recall) * _NUM_TRIALS:
            if len(rounds) * _TABLES_PER_ROUND >= _MAX_TABLES:
                raise ValueError(
                    f"a recall of {recall} is out of reach with so many edits"
                )
            rounds.append(walks := Walks.draw(size, _TABLES_PER_ROUND, rng))
            item_keys = walks.keys(self.words, starts[missed], ends[missed])
            is_hit = (
                item_keys
                == walks.keys(edited_words, offsets[missed], offsets[missed + 1])
            ) & (item_keys != 0)
            missed = missed[~is_hit.any(axis=0)]
        return Walks(
            size,
            np.hstack([w.coins for w in rounds]),
            np.hstack([w.samples for w in rounds]),
        )

    def _collisions(
        self, tokens: Words, words: np.ndarray
    ) -> Iterator[tuple[LengthBucketIndex, np.ndarray, np.ndarray]]:
        """Yield (bucket, window starts, items) batches for the window-item pairs that share an LSH key."""
        for bucket, candidate_starts in zip(self.classes, self._screened_starts(words)):
            for starts in _iter_batches(
                candidate_starts,
                32 * max(bucket.walks.coins.shape[1], bucket.walks.size // 8),
            ):
                ends = tokens.offsets[np.searchsorted(tokens.offsets, starts, "right")]
                keys = bucket.walks.keys(words, starts, ends).ravel()
                left = np.searchsorted(bucket.keys, keys)
                hits = np.flatnonzero(bucket.keys.take(left, mode="clip") == keys)
                counts = np.searchsorted(bucket.keys, keys[hits], "right") - left[hits]
                for batch in _iter_batches(np.arange(len(hits)), counts.max(initial=1)):
                    items = bucket.items[
                        text.concat_ranges(left[hits[batch]], counts[batch])
                    ]
                    yield bucket, np.repeat(
                        starts[hits[batch] % len(starts)], counts[batch]
                    ), items

    def _screened_starts(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """For each length bucket, yield the start positions of the windows that pass the q-gram prefilter."""
        single_text_idx = np.zeros(len(words), bool)
        pad_width = max((bucket.reach for bucket in self.classes), default=0) + max(
            _PREFILTER_NGRAM_SIZES
        )
        ngrams = (
            text.hash_ngrams(words, single_text_idx, q)[0].view(np.int64)
            for q in _PREFILTER_NGRAM_SIZES
        )
        masks_by_size = [
            np.pad(self.screen[hashes & len(self.screen) - 1], (1, pad_width))
            for hashes in ngrams
        ]
        for bucket_id, bucket in enumerate(self.classes):
            passes = np.ones(len(words), bool)
            for q, masks, min_hits in zip(
                _PREFILTER_NGRAM_SIZES, masks_by_size, bucket.least_grams
            ):
                cum_hits = (masks & _length_bucket_bit(bucket_id) != 0).cumsum(
                    dtype=np.int32
                )
                passes &= (
                    cum_hits[max(bucket.reach - q + 1, 0) :][: len(words)]
                    - cum_hits[: len(words)]
                    >= min_hits
                )
            yield np.flatnonzero(passes)

    def _verified(
        self,
        tokens: Words,
        words: np.ndarray,
        positions: np.ndarray,
        items: np.ndarray,
        stride: int,
    ) -> np.ndarray:
        text_idx = np.searchsorted(tokens.offsets, positions, "right") - 1
        lengths = np.diff(self.offsets)[items]
        max_edits = self.max_edits[items]
        lo = np.maximum(positions - max_edits, tokens.offsets[text_idx])
        hi = np.minimum(
            positions + stride + lengths + 2 * max_edits, tokens.offsets[text_idx + 1]
        )
        patterns = _slice_and_pad(
            self.words, self.offsets[items], self.offsets[items + 1], lengths.max()
        )
        edits, starts, ends = find_closest_passages(
            patterns, lengths, _slice_and_pad(words, lo, hi, (hi - lo).max())
        )
        shift = lo - tokens.offsets[text_idx]
        return np.column_stack([text_idx, items, edits, starts + shift, ends + shift])[
            edits <= max_edits
        ]


def find_closest_passages(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of the best match for each row's pattern within its region.

    Implements Sellers' dynamic programming algorithm, vectorized across rows. Each cell is encoded as
    ``distance * edit_cost + start``, so ties are broken by the earliest start.
    """
    edit_cost = regions.shape[1] + 1
    dtype = (
        np.int32
        if edit_cost * (edit_cost + patterns.shape[1] + 1) < 1 << 31
        else np.int64
    )
    insertion_costs = np.arange(edit_cost, dtype=dtype) * edit_cost
    costs = np.tile(np.arange(edit_cost, dtype=dtype), (len(regions), 1))
    final_costs = costs.copy()
    for pos in range(patterns.shape[1]):
        substitution_costs = costs[:, :-1] + (
            regions != patterns[:, pos, None]
        ) * dtype(edit_cost)
        costs += edit_cost
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
        is_complete = lengths == pos + 1
        final_costs[is_complete] = costs[is_complete]
    return *np.divmod(final_costs.min(axis=1), edit_cost), final_costs.argmin(axis=1)


def _length_bucket_bit(bucket_ids: np.ndarray | int) -> np.ndarray:
    return np.uint8(1 << bucket_ids % 8)


def _slice_and_pad(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(width)
    return np.where(
        positions < ends[:, None], words.take(positions, mode="clip"), _PAD_TOKEN
    )


def _iter_batches(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    batch_size = max(_MAX_BATCH_CELLS // cells_per_value, 1)
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def _apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random deletions, substitutions and insertions, padded with random words."""
    positions = rng.choice(len(words), num_edits, replace=False)
    repeats = np.ones(len(words), int)
    repeats[positions] = rng.integers(3, size=num_edits)
    variant = np.repeat(words, repeats)
    changed_idx = text.counts_to_offsets(repeats)[positions[repeats[positions] > 0]]
    variant[changed_idx] = rng.integers(1 << 64, size=len(changed_idx), dtype=np.uint64)
    return np.concatenate(
        [variant, rng.integers(1 << 64, size=len(words), dtype=np.uint64)]
    )
