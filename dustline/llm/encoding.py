"""Task-local batch encoding of texts to token ids."""

import json
import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from dustline.llm.text import Words, flatten_lists, counts_to_offsets, utf8_buffers

# Word cache limit, large enough for the distinct words in a default-sized task.
_REMEMBERED_BYTES = 96 << 20
_TEXTS_PER_CALL = 256
_WORDS_PER_CALL = 1_024
_SEPARATOR = " \x00 "
# Latin and Cyrillic letters, whose normalization does not depend on adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)])))
# Tokenizer steps that never cross whitespace boundaries. The pre-tokenizers also drop the whitespace.
_LOCAL_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase", "StripAccents")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_DROPPERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the full text."""
    config = json.loads(tokenizer_json)

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and bool(pre_tokenizers)
        and pre_tokenizers[0] in _SPACE_DROPPERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation", "Split")
            for step in pre_tokenizers[1:]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


def _join_words(words: pa.LargeStringArray, separator: str) -> str:
    """Concatenate the words into one string, appending the separator after each."""
    empty, delimiter = (
        pa.scalar(value, pa.large_string()) for value in ("", separator)
    )
    return (
        utf8_buffers(pc.binary_join_element_wise(words, empty, delimiter))[0]
        .tobytes()
        .decode()
    )


@dataclass(frozen=True)
class _PlainWords:
    """Fast path for words made up of ``letters``, bypassing tokenizer steps that only remap characters.

    ``spelling`` maps each byte to the code point the model expects. ``marks`` holds the punctuation
    that the tokenizer splits off a word. ``is_last`` flags the token ids that end a word.
    """

    model: Tokenizer
    letters: str
    marks: str
    spelling: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Build the fast path by probing how a word-by-word tokenizer handles each letter.

        The model must use an end-of-word suffix. Returns None if the tokenizer is unsupported.
        """
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        later_steps = json.loads(tokenizer.pre_tokenizer.__getstate__()).get(
            "pretokenizers", []
        )[1:]
        if not suffix or any(step["type"] == "Split" for step in later_steps):
            return None
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        letters, byte_to_codepoint = "", np.arange(256, dtype="<u4")
        for letter, lower in zip(_LETTERS, pc.utf8_lower(_LETTERS).as_py()):
            mapped, *extra_pieces = pre_tokenize(2 * lower)
            is_only_lowercased = normalize(letter) == normalize(lower) == lower
            if (
                is_only_lowercased
                and not extra_pieces
                and len(mapped) == 2 * len(lower.encode())
            ):
                letters += letter
                byte_to_codepoint[list(2 * lower.encode())] = list(map(ord, mapped))
        punct = "".join(
            char
            for char in string.punctuation
            if pre_tokenize(f"a{char}") == ["a", char]
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not letters or any(
            not token.isascii() or not token.rstrip(punct).strip(letters)
            for token in added_tokens
        ):
            return None

        model = Tokenizer(tokenizer.model)
        model.pre_tokenizer = CharDelimiterSplit(" ")
        vocabulary = model.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return cls(model, letters, punct, byte_to_codepoint, is_word_end)

    def accepts(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return a mask of the non-empty words that contain only supported letters."""
        remaining_bytes = pc.binary_length(
            pc.utf8_ltrim(words, self.letters)
        ).to_numpy()
        return (remaining_bytes == 0) & (pc.binary_length(words).to_numpy() > 0)

    def halves(self, words: pa.LargeStringArray) -> pa.LargeStringArray:
        """Split each word into a lowercased body and trailing punctuation, preserving its token ids.

        "Yes!" becomes "yes" and "!". Unsupported words are left intact: "1st" becomes "1st" and "".
        """
        data, offsets = utf8_buffers(words)
        stripped = pc.ascii_rtrim(words, self.marks)
        is_plain = self.accepts(stripped)
        split_points = np.where(
            is_plain, offsets[:-1] + pc.binary_length(stripped).to_numpy(), offsets[1:]
        )
        part_offsets = np.append(
            np.column_stack([offsets[:-1], split_points]), len(data)
        )
        parts = pa.LargeStringArray.from_buffers(
            len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
        )
        return pc.if_else(np.repeat(is_plain, 2), pc.utf8_lower(parts), parts)

    def encode(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and word end offsets for lowercase words that pass ``accepts``."""
        data = np.frombuffer(_join_words(words, " ").encode(), np.uint8)
        ids = _encode_text(
            self.model, self.spelling[data].tobytes().decode("utf-32-le")
        )
        return ids, np.flatnonzero(self.is_last[ids]) + 1


class Encoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    When word-by-word encoding gives the same ids, words are cached per task and only cache misses are
    tokenized, which is several times faster. The cache is cleared when it exceeds a fixed size.
    """

    def __init__(self, tokenizer_json: str, word_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        if word_by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            # The model only sees our cache misses, so its own cache would cost more than it saves.
            self._tokenizer.model._resize_cache(0)
        self._plain = _PlainWords.of(self._tokenizer) if word_by_word else None
        self._forget()

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of the text boundaries."""
        if not self._word_by_word:
            return flatten_lists(self._tokenize(texts))
        words = Words.split(texts)
        dict_array = words.strings().dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_words(dict_array.dictionary).take(dict_array.indices)
        )
        return ids, offsets[words.offsets]

    def _encode_words(self, unique_words: pa.LargeStringArray) -> pa.ListArray:
        if not self._plain:
            return self._recall(unique_words)
        # Lowercasing and splitting off trailing punctuation greatly reduces cache misses.
        dict_array = self._plain.halves(unique_words).dictionary_encode()
        ids, offsets = flatten_lists(
            self._recall(dict_array.dictionary).take(dict_array.indices)
        )
        return pa.ListArray.from_arrays(offsets[::2], ids)

    def _recall(self, unique_words: pa.LargeStringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Look up the cached words in the input so that the hash table is built from the smaller side.
        input_idx = pc.index_in(self._words, value_set=unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = (
            self._plain.accepts(unique_words.take(misses))
            if self._plain
            else np.zeros(len(misses), bool)
        )
        words, ids = [self._words], [self._ids]
        for use_fast_path in (True, False):
            subset = misses[is_plain == use_fast_path]
            cache_idx[subset] = sum(map(len, words)) + np.arange(len(subset))
            words.append(unique_words.take(subset))
            for start in range(0, len(subset), _WORDS_PER_CALL):
                ids.append(
                    self._tokenize_together(
                        words[-1][start : start + _WORDS_PER_CALL], use_fast_path
                    )
                )
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _tokenize_together(
        self, words: pa.LargeStringArray, use_fast_path: bool
    ) -> pa.ListArray:
        """Tokenize the words as one string for speed, or individually if the boundary and word counts differ."""
        ids, ends = (
            self._plain.encode(words)
            if use_fast_path
            else self._encode_separated(words)
        )
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._tokenize(words)
        )

    def _encode_separated(
        self, words: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_text(self._tokenizer, _join_words(words, _SEPARATOR))
        separators = np.flatnonzero(
            np.isin(ids, _encode_text(self._tokenizer, _SEPARATOR))
        )
        return np.delete(ids, separators), separators - np.arange(len(separators))

    def _tokenize(self, texts: pa.LargeStringArray) -> pa.ListArray:
        id_chunks, counts = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            counts.extend(map(len, id_lists))
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.array(counts, np.int64)), np.concatenate(id_chunks)
        )
