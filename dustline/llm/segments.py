"""Maximal-scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# True log-odds have a decay of 1. The fit shrinks towards that prior with this pseudocount of segments.
_PRIOR_SEGMENTS = 10


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    gains: Iterable[tuple[int, float]], toll: float
) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for all maximal-scoring segments, in linear time (Ruzzo and Tompa, 1999).

    ``toll`` is a penalty applied at every position. ``gains`` holds sparse ``(position, gain)`` pairs in
    ascending position order; those positions score ``gain - toll``.
    """
    stack: list[_CandidateSegment] = []
    total_gain = 0.0
    for position, gain in gains:
        start = position
        sum_before = total_gain - toll * position
        total_gain += gain
        if gain <= toll:
            continue
        sum_after = total_gain - toll * (position + 1)
        # Each candidate links to the nearest earlier one with a lower starting prefix sum, to avoid rescanning.
        prev_index = len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index].before >= sum_before:
                prev_index = stack[prev_index].lower
            if prev_index < 0 or stack[prev_index].after >= sum_after:
                break
            prev_segment = stack[prev_index]
            del stack[prev_index:]
            start = prev_segment.start
            sum_before = prev_segment.before
            prev_index = prev_segment.lower
        stack.append(
            _CandidateSegment(start, position + 1, sum_before, sum_after, prev_index)
        )
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel model of the maximum segment score in random text (Karlin and Altschul, 1990).

    In ``n`` words, the expected number of segments scoring at least ``s`` is ``rate * n * exp(-decay * s)``.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls,
        num_words: float,
        num_segments: float,
        total_score: float,
        least_score: float,
    ) -> "ExtremeValues":
        """Fit the model to the count and total score of all segments found in ``num_words`` words of random text."""
        excess = total_score - num_segments * least_score
        decay = (num_segments + _PRIOR_SEGMENTS) / (excess + _PRIOR_SEGMENTS)
        return cls(
            (num_segments + 1)
            / (num_words + 1)
            * math.exp(min(decay, 1.0) * least_score),
            min(decay, 1.0),
        )

    def surprise(self, score: float, num_words: int) -> float:
        """Return the negative log E-value (expected count by chance) of ``score`` in a text of this length."""
        return self.decay * score - math.log(self.rate * num_words)

    def p_value(self, score: float, num_words: int) -> float:
        """Return the probability that a random text of this length has a segment scoring at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, num_words)))

    def evidence(self, scores: Iterable[float], num_words: int) -> float:
        """Return the top segments' negative log p-value by the Karlin-Altschul sum statistic (1993); at least 0."""
        cumulative_scores = accumulate(
            self.surprise(score, num_words) for score in sorted(scores, reverse=True)
        )
        neg_log_p_values = (
            total
            - (count - 1) * math.log(total)
            + math.lgamma(count + 1)
            + math.lgamma(count)
            for count, total in enumerate(cumulative_scores, 1)
            # The approximation only holds in the tail and would overstate the significance of smaller sums.
            if total > count * (count - 1)
        )
        return max(neg_log_p_values, default=0.0)
