"""One shard of a BM25 index whose terms are token ids (Robertson and Zaragoza 2009).

A document's score is bounded above by its total weight minus the weights of the terms known to be
absent from the query. A shard processes its highest-weight terms first and prunes a query once no
upper bound reaches its minimum score (after Turtle and Flood 1995). Pruning never drops a hit.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tidemark.llm.words import lengths_to_offsets, run_indices

_BM25_K1 = 1.2
_BM25_B = 0.75
# Posting lists covering at least this fraction of a shard's documents are faster as matrix rows.
_DENSE_TERM_RATIO = 1 / 16
# Number of matrix rows processed between checks of the upper bounds against the minimum scores.
_TERMS_PER_STEP = 192
# Pruned queries stay in the matrix until the fraction of active rows drops below this threshold.
_COPY_THRESHOLD = 7 / 8
# Approximate number of query terms per lookup in the sparse posting lists, to bound the matches.
_LOOKUP_BATCH_SIZE = 1 << 13
_FLOAT_PRECISION_BITS = 24
_GOLDEN_RATIO = (1 + 5**0.5) / 2


class CorpusStatistics(NamedTuple):
    """Global statistics shared by all shards, so that scores do not depend on the sharding."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: int, num_tokens: int
    ) -> "CorpusStatistics":
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), num_tokens / max(num_docs, 1))


def compute_term_frequencies(
    documents: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms and their frequencies as flat arrays, plus offsets.

    Documents must not be empty.
    """
    terms = np.concatenate(
        [np.sort(token_ids.astype(np.int32)) for token_ids in documents]
    )
    doc_offsets = lengths_to_offsets([len(token_ids) for token_ids in documents])
    is_run_start = np.ones(len(terms) + 1, bool)
    np.not_equal(terms[1:], terms[:-1], out=is_run_start[1:-1])
    is_run_start[doc_offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        terms[run_starts[:-1]],
        np.diff(run_starts),
        run_starts.searchsorted(doc_offsets),
    )


class WeightedTerms(NamedTuple):
    """Forward index: flat arrays of each document's distinct terms and weights, plus offsets."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, documents: list[np.ndarray], corpus: CorpusStatistics
    ) -> "WeightedTerms":
        terms, term_freqs, offsets = compute_term_frequencies(documents)
        relative_lengths = np.array(
            [len(token_ids) / corpus.mean_length for token_ids in documents], np.float32
        )
        length_norms = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_lengths)
        term_freqs = term_freqs.astype(np.float32)
        length_norms = np.repeat(length_norms, np.diff(offsets))
        weights = (
            corpus.idf[terms]
            * term_freqs
            * (_BM25_K1 + 1)
            / (term_freqs + length_norms)
        )
        return cls(terms, weights, offsets)

    @classmethod
    def joined(cls, parts: Sequence["WeightedTerms"]) -> "WeightedTerms":
        terms, weights, offsets = zip(*parts)
        lengths = np.concatenate([np.diff(part_offsets) for part_offsets in offsets])
        return cls(
            np.concatenate(terms), np.concatenate(weights), lengths_to_offsets(lengths)
        )

    def take(self, doc_indices: np.ndarray) -> "WeightedTerms":
        lengths = np.diff(self.offsets)[doc_indices]
        entries = run_indices(self.offsets[doc_indices], lengths)
        return WeightedTerms(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )


class Postings(NamedTuple):
    """Inverted index: for each term, the indices of the documents containing it and its weights.

    The most common term in the corpus comes first, then the dense posting lists by weight, then
    the sparse ones. Weights are rounded to the least significant bit of their document's entry in
    ``totals``, so sums are order-independent and duplicate documents tie in any shard. The first
    term would be lost at that precision, so it is neither rounded nor included in the totals.
    """

    terms: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, documents: WeightedTerms, corpus: CorpusStatistics) -> "Postings":
        terms, weights, offsets = documents
        doc_sizes = np.diff(offsets)
        most_common_term = corpus.idf.argmin()
        posting_docs = np.repeat(
            np.arange(len(doc_sizes), dtype=np.min_scalar_type(len(doc_sizes))),
            doc_sizes,
        )
        max_totals = np.bincount(posting_docs, weights) * (
            1 + doc_sizes * 2.0 ** (1 - _FLOAT_PRECISION_BITS)
        )
        ulps = np.ldexp(1.0, np.frexp(max_totals)[1] - _FLOAT_PRECISION_BITS).repeat(
            doc_sizes
        )
        # Dither the rounding threshold per term so the rounding errors of equal weights cancel.
        dither = (np.arange(len(corpus.idf)) * _GOLDEN_RATIO % 1)[terms]
        rounded = np.where(
            terms == most_common_term, 0, np.floor(weights / ulps + dither) * ulps
        )
        totals = np.bincount(posting_docs, rounded).astype(np.float32)
        weights = np.where(terms == most_common_term, weights, rounded).astype(
            np.float32
        )

        doc_freqs, term_totals = (
            np.bincount(terms, w, len(corpus.idf)) for w in (None, rounded)
        )
        other_terms = np.flatnonzero(
            (doc_freqs > 0) & (np.arange(len(doc_freqs)) != most_common_term)
        )
        is_sparse = doc_freqs[other_terms] < _dense_postings_threshold(len(doc_sizes))
        sorted_terms = np.append(
            most_common_term,
            other_terms[np.lexsort((-term_totals[other_terms], is_sparse))],
        )
        ranks = np.zeros(len(doc_freqs), np.min_scalar_type(len(sorted_terms)))
        ranks[sorted_terms] = np.arange(len(sorted_terms))
        order = np.argsort(ranks[terms], kind="stable")
        return cls(
            sorted_terms,
            lengths_to_offsets(doc_freqs[sorted_terms]),
            posting_docs[order],
            weights[order],
            totals,
        )


def get_document_terms(
    doc_indices: np.ndarray,
    terms: np.ndarray,
    offsets: np.ndarray,
    posting_docs: np.ndarray,
) -> list[np.ndarray]:
    """Return each document's distinct terms from the postings. ``doc_indices`` must be sorted."""
    is_selected = np.zeros(doc_indices[-1] + 2, bool)
    is_selected[doc_indices] = True
    entries = np.flatnonzero(is_selected.take(posting_docs, mode="clip"))
    entry_terms = terms[offsets.searchsorted(entries, "right") - 1]
    entry_docs = posting_docs[entries]
    order = np.argsort(entry_docs, kind="stable")
    return np.split(entry_terms[order], entry_docs[order].searchsorted(doc_indices[1:]))


class QueryBatch:
    """Queries of distinct terms, inverted once so a shard only does work for its own documents."""

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, corpus: CorpusStatistics
    ) -> None:
        self.count = len(offsets) - 1
        self.lengths = np.diff(offsets)
        self._runs = np.split(terms, offsets[1:-1])
        query_indices = np.repeat(np.arange(self.count, dtype=np.intp), self.lengths)
        is_query_term = np.bincount(terms, minlength=len(corpus.idf)) > 0
        # All terms that appear in no query map to row 0.
        self._rows = np.cumsum(is_query_term) * is_query_term
        self._bits = np.zeros(
            (is_query_term.sum() + 1, (self.count + 7) // 8), np.uint8
        )
        bit_masks = (128 >> query_indices % 8).astype(np.uint8)
        np.add.at(
            self._bits.ravel(),
            self._rows[terms] * self._bits.shape[1] + query_indices // 8,
            bit_masks,
        )

    def lacking(self, query_indices: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return one mask row per query, with 1 where the query has none of a column's terms.

        Terms beyond ``_TERMS_PER_STEP`` are assigned to the same columns round-robin.
        """
        width = min(len(terms), _TERMS_PER_STEP)
        rows = np.append(self._rows[terms], np.zeros(-len(terms) % width, int)).reshape(
            -1, width
        )
        bits = (
            np.bitwise_or.reduce(self._bits[rows])
            .T.copy()
            .take(query_indices // 8, axis=0)
        )
        bits &= (128 >> query_indices % 8).astype(np.uint8)[:, None]
        return (bits == 0).view(np.uint8).astype(np.float32)

    def terms(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated terms of the given queries."""
        return np.concatenate(
            [self._runs[query_index] for query_index in query_indices.tolist()]
        )


class Bm25Index:
    """An index built from token ids, weighted terms or postings, queryable with any document."""

    def __init__(
        self,
        documents: list[np.ndarray] | WeightedTerms | Postings,
        corpus: CorpusStatistics,
    ) -> None:
        if not isinstance(documents, WeightedTerms | Postings):
            documents = WeightedTerms.of(documents, corpus)
        if not isinstance(documents, Postings):
            documents = Postings.of(documents, corpus)
        self._terms, self._offsets, self._holders, self._weights, self._totals = (
            documents
        )
        self._lengths = np.diff(self._offsets)
        self._corpus = corpus
        self._first_short = 1 + np.count_nonzero(
            self._lengths[1:] >= _dense_postings_threshold(len(self._totals))
        )

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``doc_index`` as the query."""
        [terms] = get_document_terms(
            np.array([doc_index]), self._terms, self._offsets, self._holders
        )
        return self.score_queries(
            QueryBatch(terms, lengths_to_offsets([len(terms)]), self._corpus)
        )[0]

    def score_queries(self, queries: QueryBatch) -> np.ndarray:
        """Return a score matrix with one row per query and one column per document."""
        return self.contenders(
            queries, np.zeros(queries.count), np.arange(len(self._totals))
        )[1]

    def contenders(
        self, queries: QueryBatch, min_scores: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching queries and their scores for all of ``doc_indices``.

        A query matches if at least one of those documents reaches its minimum score.
        """
        doc_columns = np.full(len(self._totals), len(doc_indices))
        doc_columns[doc_indices] = np.arange(len(doc_indices))
        [common_weights], remaining_weights = (
            self._matrix(0, 1, doc_columns, len(doc_indices)),
            self._totals[doc_indices],
        )
        query_indices = np.flatnonzero(
            remaining_weights.max() + common_weights.max() >= min_scores
        )
        upper_bounds = np.broadcast_to(
            remaining_weights, (len(query_indices), len(doc_indices))
        )
        step_offsets = {
            *range(1, self._first_short, _TERMS_PER_STEP),
            self._first_short,
            len(self._terms),
        }
        for start, end in pairwise(sorted(step_offsets)):
            if not len(query_indices):
                break
            weights = self._matrix(start, end, doc_columns, len(doc_indices))
            missing_weights = (
                queries.lacking(query_indices, self._terms[start:end]) @ weights
            )
            new_bounds = np.subtract(upper_bounds, missing_weights, out=missing_weights)
            # Sparse posting lists share rows, which gives an upper bound but not an exact score.
            if start < self._first_short:
                upper_bounds = new_bounds
                remaining_weights = remaining_weights - weights.sum(axis=0)
            meets_min_score = (
                new_bounds.max(axis=1) + common_weights.max()
                >= min_scores[query_indices]
            )
            if meets_min_score.mean() < _COPY_THRESHOLD or end == len(self._terms):
                query_indices = query_indices[meets_min_score]
                upper_bounds = upper_bounds[meets_min_score]
        scores = np.subtract(upper_bounds, remaining_weights, order="C")
        if len(query_indices):
            self._add_short_lists(scores, queries, query_indices, doc_columns)
            scores += (
                1 - queries.lacking(query_indices, self._terms[:1])
            ) * common_weights
        meets_min_score = scores.max(axis=1) >= min_scores[query_indices]
        return query_indices[meets_min_score], scores[meets_min_score]

    def _matrix(
        self, start: int, end: int, doc_columns: np.ndarray, width: int
    ) -> np.ndarray:
        """Sum posting lists round-robin into the rows of a step. Column ``width`` is dropped."""
        entries = slice(self._offsets[start], self._offsets[end])
        rows = np.arange(end - start) % _TERMS_PER_STEP
        flat_indices = np.repeat(rows * (width + 1), self._lengths[start:end])
        flat_indices += doc_columns.take(self._holders[entries])
        matrix = np.zeros((rows.max() + 1, width + 1), np.float32)
        np.add.at(matrix.ravel(), flat_indices, self._weights[entries])
        return matrix[:, :width]

    def _add_short_lists(
        self,
        scores: np.ndarray,
        queries: QueryBatch,
        query_indices: np.ndarray,
        doc_columns: np.ndarray,
    ) -> None:
        terms = self._terms[self._first_short :]
        offsets = self._offsets[self._first_short :]
        posting_columns = doc_columns.take(self._holders[offsets[0] :])
        width = scores.shape[1]
        selected = np.flatnonzero(posting_columns < width)
        posting_columns = posting_columns[selected]
        weights = self._weights[offsets[0] :][selected]
        offsets = selected.searchsorted(offsets - offsets[0])
        starts, lengths = np.zeros((2, len(self._corpus.idf)), np.int32)
        starts[terms], lengths[terms] = offsets[:-1], np.diff(offsets)

        query_lengths = queries.lengths[query_indices]
        batch_offsets = (
            np.flatnonzero(np.diff(np.cumsum(query_lengths) // _LOOKUP_BATCH_SIZE)) + 1
        )
        for start, end in pairwise([0, *batch_offsets, len(query_indices)]):
            query_terms = queries.terms(query_indices[start:end])
            matched = np.flatnonzero(lengths.take(query_terms) > 0)
            row_offsets = np.repeat(
                np.arange(start, end) * width, query_lengths[start:end]
            )[matched]
            posting_counts = lengths.take(query_terms[matched])
            entries = run_indices(starts.take(query_terms[matched]), posting_counts)
            flat_indices = posting_columns.take(entries)
            flat_indices += row_offsets.repeat(posting_counts)
            np.add.at(scores.ravel(), flat_indices, weights.take(entries))


def _dense_postings_threshold(num_docs: int) -> float:
    return max(_DENSE_TERM_RATIO * num_docs, 2)
