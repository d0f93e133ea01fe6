"""Words and their hashes for many texts at once, inside a task."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
CHUNK_BYTES = 1 << 19

# Scripts that are written without spaces, in which every character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# The increment and the two multipliers of SplitMix64.
_GAMMA, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lookup_table(characters: str) -> np.ndarray:
    """A table that tells for each byte whether it is one of these ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


# Ways to split: a word is a run of bytes of one kind, and bytes of kind 0 belong to no word.
SPLIT_ON_WHITESPACE = (~byte_lookup_table(string.whitespace)).astype(np.uint8)
LETTER_RUNS = (
    byte_lookup_table(string.ascii_letters + string.digits) | (np.arange(256) > 127)
).astype(np.uint8)
LETTER_AND_SYMBOL_RUNS = SPLIT_ON_WHITESPACE + LETTER_RUNS
SPLIT_ON_NEWLINES = (~byte_lookup_table("\n")).astype(np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts, as ranges of their UTF-8 bytes.

    Text ``i`` has the bytes from ``bounds[i]`` and the words from ``offsets[i]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.LargeStringArray, kinds: np.ndarray = SPLIT_ON_WHITESPACE
    ) -> "Words":
        return cls.of_bytes(*utf8_buffers(texts), kinds)

    @classmethod
    def of_bytes(
        cls, data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray
    ) -> "Words":
        kind = kinds.take(data)
        changes = np.ones(len(data) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=changes[1:-1])
        changes[bounds] = True
        edges = np.flatnonzero(changes)
        runs = np.flatnonzero(kind[edges[:-1]] != 0)
        starts = edges[runs]
        return cls(
            data, bounds, starts, edges[runs + 1], np.searchsorted(starts, bounds)
        )

    @classmethod
    def normalized(cls, texts: pa.LargeStringArray) -> "Words":
        """Lower-cased runs of letters and digits, so that case, punctuation and spacing do not matter."""
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(texts),
            f"({_UNSPACED_SCRIPT_PATTERN})|{_NON_ASCII_PUNCTUATION_PATTERN}",
            r" \1 ",
        )
        return cls.split(spaced, LETTER_RUNS)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def only(self, is_kept: np.ndarray) -> "Words":
        """The words of the texts that are marked."""
        sizes, counts = np.diff(self.bounds), self.counts
        kept = np.repeat(is_kept, counts)
        shift = np.repeat(np.cumsum(sizes * ~is_kept)[is_kept], counts[is_kept])
        data = self.data[np.repeat(is_kept, sizes)]
        bounds = counts_to_offsets(sizes[is_kept])
        return Words(
            data,
            bounds,
            self.starts[kept] - shift,
            self.ends[kept] - shift,
            counts_to_offsets(counts[is_kept]),
        )

    def strings(self) -> pa.LargeStringArray:
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends)


def sanitized_text() -> Column:
    """The ``text`` column as tasks take it: never null, and with broken UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def map_text_batches(
    function: Callable[[pa.LargeStringArray], pa.Array], result_type: str
) -> Column:
    """One result for each ``text``, from a function that is given a chunk of texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch))

    return arrow_udf(apply, result_type)(sanitized_text())


def iter_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Consecutive whole texts of about ``size`` bytes together, which bounds a task's working memory."""
    texts = texts.cast(pa.large_string()).fill_null("")
    cuts = np.flatnonzero(np.diff(utf8_buffers(texts)[1][:-1] // size)) + 1
    return (texts[first:end] for first, end in pairwise([0, *cuts, len(texts)]))


def utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without a copy, and the offsets at which the texts meet."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of bytes: the sum of its scrambled eight-byte blocks, and its length."""
    lengths = ends - starts
    eight_from = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    sums = mix64(
        eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    blocks = (lengths[long] - 1) // 8
    owner = np.repeat(long, blocks)
    skipped = 8 * concat_ranges(np.ones_like(blocks), blocks)
    rest = (
        eight_from[starts[owner] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
    )
    sums[long] += segment_sums(
        mix64(rest + skipped.astype(np.uint64) * _GAMMA), counts_to_offsets(blocks)
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers that spreads every bit over all others."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GAMMA
        + second.astype(np.uint64, copy=False)
        + _GAMMA
    )


def hash_ngrams(
    hashes: np.ndarray, owners: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first word of every ``size`` consecutive words that lie within one text."""
    count = max(len(hashes) - size + 1, 0)
    grams = hashes[:count]
    for step in range(1, size):
        grams = combine_hashes(grams, hashes[step : step + count])
    firsts = np.flatnonzero(owners[:count] == owners[size - 1 :])
    return grams[firsts], firsts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values; 0 for an empty run."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all lists, and the offsets at which the lists meet."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]
