"""Compact storage for committed write labels that does not grow with the micro-batch count."""

import re


class LabelSet:
    """A set of labels that stores consecutive numeric suffixes as ranges.

    Attributes:
        ranges: Maps each label prefix to the inclusive ``[start, end]`` ranges of its suffixes.
    """

    def __init__(self, ranges: dict[str, list[list[int]]]) -> None:
        self.ranges = ranges

    def __contains__(self, label: str) -> bool:
        prefix, number = _split_label(label)
        return any(start <= number <= end for start, end in self.ranges.get(prefix, ()))

    def add(self, label: str) -> None:
        if label in self:
            return
        prefix, number = _split_label(label)
        prefix_ranges = self.ranges.setdefault(prefix, [])
        if prefix_ranges and prefix_ranges[-1][1] == number - 1:
            prefix_ranges[-1][1] = number
        else:
            prefix_ranges.append([number, number])


def _split_label(label: str) -> tuple[str, int]:
    prefix, number = re.fullmatch("(.*?)(0|[1-9][0-9]*)?", label).groups()
    return prefix, int(number or -1)
