"""Pack documents into context windows using only their IDs, token counts and BM25 hits.

In each pass, a batch of seeds queries all unused documents. The seeds are then processed in order,
which resolves conflicts over shared hits. If all of a seed's hits were assigned elsewhere, its
window stays open and it searches again in the next pass. Each neighbour is therefore the
highest-ranked unused document in the whole corpus.
"""

from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np

from tidemark.llm.retrieval import DocumentMetadata, ShardedIndex

# These limits bound memory use per pass. Smaller values need more passes but miss no neighbours.
_SEEDS_PER_PASS = 2048
_HITS_PER_PASS = 1024


class DocumentSegment(NamedTuple):
    doc: int
    start: int
    length: int
    sequence_id: int
    offset: int


@dataclass
class _OpenWindow:
    """A window being filled. ``parts`` holds a (doc, start, length) per pending token range."""

    seed: int
    parts: list[tuple[int, int, int]] = field(default_factory=list)
    contents: set[int] = field(default_factory=set)
    tokens: int = 0


class WindowPacker:
    """Packs an index's ``tokens`` into fixed-size windows. Only the last window may be partial."""

    def __init__(self, index: ShardedIndex, tokens: int, window: int) -> None:
        self._index = index
        self._tokens = tokens
        self._window = window
        self._unused = np.ones(index.documents, bool)
        self._open: list[_OpenWindow] = []
        self._starts: dict[int, int] = {}
        self._facts: DocumentMetadata | None = None
        self._all_described = False
        self._position = 0

    def pieces(self) -> Iterator[DocumentSegment]:
        while self._unused.any() or len(self._open) > 1:
            yield from self._pass(self._new_seeds())
        for window in self._open:
            for part in window.parts:
                yield self._place(*part)

    def _new_seeds(self) -> list[int]:
        """Select new seeds for the next pass and release open windows that cannot be filled."""
        remaining_docs = self._unused.sum() + sum(
            len(window.parts) for window in self._open
        )
        if remaining_docs <= _HITS_PER_PASS:
            # Each search returns all remaining documents, so one chain of windows can pack them.
            self._keep_open(0)
            return np.flatnonzero(self._unused).tolist()
        fillable_windows = (self._tokens - self._position) // (2 * self._window)
        max_seeds = min(max(fillable_windows, 1), _SEEDS_PER_PASS)
        self._keep_open(max_seeds)
        unused = np.flatnonzero(self._unused)
        count = min(max_seeds - len(self._open), len(unused))
        # Spread seeds across the index, since seeds on the same topic compete for the same hits.
        return [int(unused[n * len(unused) // count]) for n in range(count)]

    def _keep_open(self, count: int) -> None:
        for window in self._open[count:]:
            for doc, start, _ in window.parts:
                self._unused[doc], self._starts[doc] = True, start
        del self._open[count:]

    def _pass(self, new_seeds: list[int]) -> Iterator[DocumentSegment]:
        seeds = np.array(new_seeds, np.uint32)
        if new_seeds:
            self._describe(seeds)
        seen = {window.seed: set(window.contents) for window in self._open}
        seen |= {seed: {self._facts[seed][1]} for seed in new_seeds}
        hits = self._index.search(
            list(seen), list(seen.values()), self._unused, _HITS_PER_PASS
        )
        self._describe(hits, seeds)
        hits_by_seed = dict(zip(seen, hits))
        is_exhaustive = hits.shape[1] == self._unused.sum()

        pending, self._open = self._open, []
        opened = (
            self._take(_OpenWindow(seed), seed)
            for seed in new_seeds
            if self._unused[seed]
        )
        for window in chain(pending, opened):
            while window and window.seed in hits_by_seed:
                ranked = hits_by_seed[window.seed]
                ends_in_duplicates = self._facts[ranked[-1]][1] in seen[window.seed]
                self._fill(
                    window, ranked, with_copies=is_exhaustive or ends_in_duplicates
                )
                if window.tokens < self._window:
                    break
                window = yield from self._close(window)
            if window:
                self._open.append(window)

    def _describe(self, *docs: np.ndarray) -> None:
        """Load metadata for ``docs``, or once for all remaining documents if they fit in a pass."""
        if self._all_described:
            return
        pending = np.array(
            [doc for window in self._open for doc, _, _ in window.parts], np.int64
        )
        if self._unused.sum() + len(pending) <= _SEEDS_PER_PASS * _HITS_PER_PASS:
            docs, self._all_described = (np.flatnonzero(self._unused), pending), True
        self._facts = self._index.describe(np.concatenate(docs, axis=None))

    def _fill(self, window: _OpenWindow, ranked: np.ndarray, with_copies: bool) -> None:
        """Fill the window from ``ranked``, adding duplicates last if ``with_copies`` is set.

        Only allow duplicates if no document outside ``ranked`` would take priority over them.
        """
        duplicates = []
        for doc in ranked[self._unused[ranked]].tolist():
            if window.tokens >= self._window:
                return
            if self._facts[doc][1] not in window.contents:
                self._take(window, doc)
            elif with_copies:
                duplicates.append(doc)
        for doc in duplicates:
            if window.tokens >= self._window:
                return
            self._take(window, doc)

    def _take(self, window: _OpenWindow, doc: int) -> _OpenWindow:
        (size, content_id), start = self._facts[doc], self._starts.pop(doc, 0)
        self._unused[doc] = False
        window.parts.append((doc, start, size - start))
        window.contents.add(content_id)
        window.tokens += size - start
        return window

    def _close(
        self, window: _OpenWindow
    ) -> Generator[DocumentSegment, None, _OpenWindow | None]:
        """Emit segments for full windows and carry the last document's overflow into a new one."""
        *leading_parts, (doc, start, length) = window.parts
        for part in leading_parts:
            yield self._place(*part)
        while length >= (available := self._window - self._position % self._window):
            yield self._place(doc, start, available)
            start = start + available
            length = length - available
        if not length:
            return None
        self._starts[doc] = start
        return self._take(_OpenWindow(doc), doc)

    def _place(self, doc: int, start: int, length: int) -> DocumentSegment:
        segment = DocumentSegment(
            doc, start, length, *divmod(self._position, self._window)
        )
        self._position += length
        return segment
