"""Helpers for text spans found by a scan. Offsets are in code points, with an exclusive end."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, new text) edits. Overlapping spans merge and use the first one's text."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda edit: (edit[0], -edit[1])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
