"""Rule-based quality filtering as a short-circuit cascade.

A document is rejected by the first rule that it breaks, and later rules never look at it. The rules
are timed on a sample and put in the order of most rejections per second. That order decides how
much work is done and which rule gets the credit, never which documents are kept.
"""

import string
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dustline.llm import text
from dustline.llm.text import Words

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5

_SYMBOLS = text.byte_lookup_table("#*$%&|<>")
_UPPERCASE = text.byte_lookup_table(string.ascii_uppercase)
_LETTERS = text.byte_lookup_table(string.ascii_letters) | (np.arange(256) > 127)
# Every code point has one byte that is no continuation byte.
_WORD_CHARACTERS = (text.SPLIT_ON_WHITESPACE == 1) & (np.arange(256) >> 6 != 0b10)


def n_words(words: Words) -> np.ndarray:
    """Runs of characters other than ASCII white space."""
    return words.counts


def word_chars(words: Words) -> np.ndarray:
    """Code points in words."""
    return text.segment_sums(_WORD_CHARACTERS.take(words.data), words.bounds)


def n_symbols(words: Words) -> np.ndarray:
    """Characters among ``#*$%&|<>``."""
    return text.segment_sums(_SYMBOLS.take(words.data), words.bounds)


def n_capitals(words: Words) -> np.ndarray:
    """Letters from A to Z."""
    return text.segment_sums(_UPPERCASE.take(words.data), words.bounds)


def n_letter_words(words: Words) -> np.ndarray:
    """Words with an ASCII letter or a character outside ASCII."""
    return text.segment_sums(
        np.logical_or.reduceat(_LETTERS.take(words.data), words.starts), words.offsets
    )


def n_dup_lines(words: Words) -> np.ndarray:
    """Lines, split at line feeds, that hold a word and equal an earlier line."""
    lines = Words.of_bytes(words.data, words.bounds, text.SPLIT_ON_NEWLINES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    uses = np.sort(
        (lines.owners << 32 | lines.strings().dictionary_encode().indices.to_numpy())[
            has_word
        ]
    )
    return np.bincount(
        uses[1:][uses[1:] == uses[:-1]] >> 32, minlength=len(words.counts)
    )


def n_repeat_words(words: Words) -> np.ndarray:
    """Words inside a window of five words that occurs twice or more, its first occurrence included."""
    owners = words.owners
    windows, firsts = text.hash_ngrams(words.hashes(), owners, REPEAT_WINDOW)
    codes = (
        pa.array(text.combine_hashes(windows, owners[firsts]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated = firsts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(owners), bool)
    is_covered[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return text.segment_sums(is_covered, words.offsets)


Metric = Callable[[Words], np.ndarray]
BASIC_METRICS = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


@dataclass(frozen=True)
class Rule:
    """``rejects`` is given the values of ``measures`` for many texts, and marks those that break the rule."""

    name: str
    measures: Sequence[Metric]
    rejects: Callable[..., np.ndarray]


DEFAULT_RULES = (
    Rule("too_short", [n_words], lambda words: words < 10),
    Rule(
        "repeated_phrases",
        [n_repeat_words, n_words],
        lambda some, words: 100 * some > 20 * words,
    ),
    Rule(
        "repeated_lines",
        [n_dup_lines, n_words],
        lambda lines, words: 10 * lines > words,
    ),
    Rule("symbols", [n_symbols, n_words], lambda symbols, words: 4 * symbols > words),
    Rule(
        "word_length",
        [word_chars, n_words],
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "few_letters",
        [n_letter_words, n_words],
        lambda some, words: 100 * some < 60 * words,
    ),
    Rule(
        "shouting",
        [n_capitals, word_chars],
        lambda capitals, chars: 100 * capitals > 40 * chars,
    ),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """The rules in the order that is cheapest on a random sample of about ``sample_rows`` documents."""
    measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.measures)
    )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in text.iter_chunks(batch["text"])
        ):
            words, values, seconds = Words.split(texts), {}, []
            for measure in measures:
                started = time.thread_time()
                values[measure] = measure(words)
                seconds.append(time.thread_time() - started)
            rejected = [
                rule.rejects(*map(values.get, rule.measures)).tolist() for rule in rules
            ]
            yield pa.record_batch({"seconds": [seconds], "rejected": [rejected]})

    if len(rules) < 2:
        return list(rules)
    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    profiles = sample.mapInArrow(
        profile, "seconds array<double>, rejected array<array<boolean>>"
    ).collect()
    if not profiles:
        return list(rules)
    costs = dict(zip(measures, np.sum([each.seconds for each in profiles], axis=0)))
    return greedy_rule_order(
        rules, costs, np.hstack([each.rejected for each in profiles])
    )


def greedy_rule_order(
    rules: Sequence[Rule], costs: dict[Metric, float], rejected: np.ndarray
) -> list[Rule]:
    """Repeatedly take the rule with most rejections per cost; ``rejected`` has a row per rule, a column per text.

    A rule is credited only with texts that got past the rules before it, and charged only for measures
    that those did not need. On a tie the cheaper rule goes first, and then the one listed first.
    """
    waiting, order = list(range(len(rules))), []
    unpaid, is_left = dict(costs), np.ones(rejected.shape[1], bool)

    def merit(number: int) -> tuple[float, float]:
        cost = sum(unpaid.get(measure, 0.0) for measure in rules[number].measures)
        return (
            np.count_nonzero(rejected[number] & is_left) / cost if cost else np.inf
        ), -cost

    while waiting:
        waiting.remove(best := max(waiting, key=merit))
        order.append(rules[best])
        is_left &= ~rejected[best]
        unpaid = {
            measure: cost
            for measure, cost in unpaid.items()
            if measure not in rules[best].measures
        }
    return order


def rule_report(rules: Sequence[Rule], measures: Sequence[Metric] = ()) -> Column:
    """A struct for the ``text`` column: ``rejected_by``, the first of ``rules`` that it breaks or null.

    ``measures`` are added under their names, and so are taken of rejected texts too. All are 0 for an
    empty text, which the default rules reject as too short.
    """
    names = [measure.__name__ for measure in measures]

    def report(texts: pa.LargeStringArray) -> pa.StructArray:
        words = Words.split(texts)
        known = {measure: measure(words) for measure in measures}
        broken = _find_first_failed_rule(words, rules, known)
        rejected_by = pa.array(
            [*(rule.name for rule in rules), None], pa.string()
        ).take(broken)
        return pa.StructArray.from_arrays(
            [*known.values(), rejected_by], [*names, "rejected_by"]
        )

    return text.map_text_batches(
        report, ", ".join([*(f"{name} bigint" for name in names), "rejected_by string"])
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The documents that break no rule. Nothing is shuffled."""
    return docs.filter(
        rule_report(order_rules(docs, rules, sample_rows))["rejected_by"].isNull()
    )


def _find_first_failed_rule(
    words: Words, rules: Sequence[Rule], known: dict[Metric, np.ndarray]
) -> np.ndarray:
    """The number of the first rule that each text breaks, or the number of rules."""
    broken = np.full(len(words.counts), len(rules))
    left = split = np.arange(len(broken))
    for number, rule in enumerate(rules):
        missing = [measure for measure in rule.measures if measure not in known]
        if missing and len(left) < len(split):
            words, split = words.only(np.isin(split, left)), left
        known = known | {measure: measure(words) for measure in missing}
        passes = ~rule.rejects(*map(known.get, rule.measures))
        broken[left[~passes]] = number
        left, known = left[passes], {
            measure: values[passes] for measure, values in known.items()
        }
    return broken
