"""Estimate the guesses needed for a value from its cheapest pattern segmentation (Wheeler 2016).

Costs are log10 guess counts, so segment costs are additive. Patterns are matched within a bounded
distance of each position, which keeps the running time linear in the length of the value.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import comb, log10
from typing import NamedTuple

# Well-known weak passwords and placeholders from sample configurations, most likely first.
WEAK_VALUES = """
password 123456 12345678 qwerty abc123 admin letmein welcome secret token changeme example default
test guest root user login master dragon monkey iloveyou sunshine princess football none null true
false your here key api placeholder redacted required optional string undefined sample dummy
""".split()

# US keyboard rows, unshifted and shifted. Each starts half a key to the right of the row above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}

# Leetspeak: digits and symbols substituted for letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")
# A word consists of ASCII letters and any non-ASCII characters.
_WORD_RUN = re.compile("[a-z\x80-\U0010ffff]+")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_ORDERS = ("{d}{s}{m}{s}{y}", "{m}{s}{d}{s}{y}", "{y}{s}{m}{s}{d}")
# Each date format, paired with the number of dates it can represent.
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 200)] + [
    (
        re.compile(
            f"(?=({'|'.join(_DATE_ORDERS).format(d=_DAY, m=_MONTH, y=year, s=sep)}))"
        ),
        count,
    )
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for sep, count in (("", 366 * num_years), ("[-/._]", 4 * 366 * num_years))
]

BRUTE_FORCE = "brute force"
CHARACTER_COST = 1.0
# An attacker must also guess which pattern comes next.
PATTERN_COST = log10(2)

SHORTEST_PATTERN, LONGEST_PATTERN = 3, 24
_MAX_REPEAT_UNIT_LENGTH = 12
_BLOCK_SIZE = 4096


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


class StrengthRating(NamedTuple):
    """A value's guess cost and its pattern types, in order of first occurrence."""

    cost: float
    patterns: list[str]


class GuessCostEstimator:
    """Estimates guess costs with a ranked dictionary of ``WEAK_VALUES`` followed by ``words``.

    ``words`` is ordered most likely first. ``places`` is a subset of such a list, without weak
    values, that maps each word to its zero-based rank.
    """

    def __init__(
        self, words: Iterable[str] = (), places: Mapping[str, int] | None = None
    ) -> None:
        unique_words = dict.fromkeys([*WEAK_VALUES, *words])
        self._ranks = {
            word: len(unique_words) + 1 + rank for word, rank in (places or {}).items()
        }
        self._ranks |= {word: rank for rank, word in enumerate(unique_words, 1)}

    def rate(self, value: str) -> StrengthRating:
        """Rate a whole value. Very long values are rated in blocks and summed to bound memory."""
        block_counts = Counter(
            value[start : start + _BLOCK_SIZE]
            for start in range(0, len(value), _BLOCK_SIZE)
        )
        pattern_costs = Counter()
        for block, count in block_counts.items():
            for segment in self.segments(block):
                pattern_costs[segment.pattern] += count * segment.cost
        return StrengthRating(pattern_costs.total(), list(pattern_costs))

    def segments(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation of the value by dynamic programming over prefixes."""
        prefix_costs, last_segments = [0.0], []
        for end, matches in enumerate(self.matches(value), 1):
            candidates = [Segment(BRUTE_FORCE, end - 1, end, CHARACTER_COST), *matches]
            best = min(
                candidates,
                key=lambda segment: prefix_costs[segment.start] + segment.cost,
            )
            prefix_costs.append(prefix_costs[best.start] + best.cost)
            if (
                best.pattern == BRUTE_FORCE
                and end > 1
                and last_segments[-1].pattern == BRUTE_FORCE
            ):
                start = last_segments[-1].start
                best = Segment(BRUTE_FORCE, start, end, (end - start) * CHARACTER_COST)
            last_segments.append(best)
        path, end = [], len(value)
        while end:
            path.append(last_segments[end - 1])
            end = path[-1].start
        return path[::-1]

    def matches(self, value: str) -> Iterator[list[Segment]]:
        """Yield the pattern matches that end at each character."""
        matchers = (
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )
        return (sum(match_lists, []) for match_lists in zip(*matchers))

    def _words(self, value: str) -> Iterator[list[Segment]]:
        variants = _get_normalised_variants(value)
        for end in range(1, len(value) + 1):
            yield [
                Segment(
                    "word",
                    start,
                    end,
                    log10(rank * _count_spelling_variants(value[start:end], word)),
                )
                for start in range(
                    max(end - LONGEST_PATTERN, 0), end - SHORTEST_PATTERN + 1
                )
                for variant in variants
                if (rank := self._ranks.get(word := variant[start:end]))
            ]

    def _repeats(self, value: str) -> Iterator[list[Segment]]:
        """Match the longest run of the shortest repeating unit that ends at each character."""
        match_lengths = dict.fromkeys(
            range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1), 0
        )
        unit_costs = {}
        for end, character in enumerate(value, 1):
            matches = []
            for period in match_lengths:
                is_repeat = end > period and character == value[end - 1 - period]
                match_lengths[period] = match_lengths[period] + 1 if is_repeat else 0
                repeat_count = match_lengths[period] // period + 1
                start = end - repeat_count * period
                if repeat_count > 1 and not (matches and matches[-1].start <= start):
                    unit = value[end - period : end]
                    if unit not in unit_costs:
                        unit_costs[unit] = self.rate(unit).cost
                    matches.append(
                        Segment(
                            "repeat", start, end, unit_costs[unit] + log10(repeat_count)
                        )
                    )
            yield matches


def iter_candidate_words(value: str) -> Iterator[str]:
    """Yield every substring of letters whose dictionary rank could affect the value's rating."""
    for variant in _get_normalised_variants(value):
        for run in _WORD_RUN.findall(variant):
            for length in range(SHORTEST_PATTERN, min(LONGEST_PATTERN, len(run)) + 1):
                yield from (
                    run[start : start + length]
                    for start in range(len(run) - length + 1)
                )


def _get_normalised_variants(value: str) -> set[str]:
    lowercased = "".join(character.lower()[0] for character in value)
    return {lowercased.translate(_LEET_SUBSTITUTIONS), lowercased}


def _count_spelling_variants(token: str, word: str) -> int:
    """Count the case and leetspeak variants that differ from ``word`` as much as ``token`` does."""
    num_uppercase = sum(map(str.isupper, token))
    is_common_casing = token.isupper() or (num_uppercase == 1 and token[0].isupper())
    num_substitutions = sum(
        actual != expected for actual, expected in zip(token.lower(), word)
    )
    return (
        2 if is_common_casing else comb(len(token), num_uppercase)
    ) * 2**num_substitutions


def _match_dates(value: str) -> Iterator[list[Segment]]:
    matches_by_end = {}
    for pattern, count in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            matches_by_end.setdefault(match.end(1), []).append(
                Segment("date", *match.span(1), log10(count))
            )
    return (matches_by_end.get(end, []) for end in range(1, len(value) + 1))


def _match_keyboard_walks(value: str) -> Iterator[list[Segment]]:
    """Match runs of adjacent keys. The cost covers the start key, length and each turn direction."""
    steps, prev_position = [], None
    for end, position in enumerate(map(_KEY_POSITIONS.get, value), 1):
        step = (
            position
            and prev_position
            and (position[0] - prev_position[0], position[1] - prev_position[1])
        )
        steps = (
            [step, *steps[: LONGEST_PATTERN - 2]]
            if step in _ADJACENT_KEY_OFFSETS
            else []
        )
        prev_position, turns, matches = position, 0, []
        for length, (earlier_step, later_step) in enumerate(
            zip(steps, [None, *steps]), 2
        ):
            turns += earlier_step != later_step
            if length >= SHORTEST_PATTERN:
                guesses = (
                    len(_KEY_POSITIONS) * length * len(_ADJACENT_KEY_OFFSETS) ** turns
                )
                matches.append(
                    Segment("keyboard walk", end - length, end, log10(guesses))
                )
        yield matches
