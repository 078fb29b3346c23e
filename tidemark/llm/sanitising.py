"""Mask identifiers and the terms that could re-identify them (Sánchez and Batet 2016).

The protected entities are the identifiers found in the corpus. An entity in n(e) of N documents
has information content log(N / n(e)). A term discloses its pointwise mutual information with the
entity, log(N n(e, t) / (n(e) n(t))). If that is close to the entity's information content, masking
the entity alone is not enough: a surname that co-occurs with only one address identifies it.

Such a term is generalised to a prefix, or removed if the prefix also discloses too much.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.llm.frames import ROW, join_with_auto_broadcast, carry, unpack_rows
from tidemark.llm.identifiers import PREFILTER_PATTERN, canonicalise, find_identifiers
from tidemark.llm.spans import replace_spans
from tidemark.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    distinct_pairs,
    hash_strings,
    split_words,
)
from tidemark.llm.workers import map_chunks, make_text_udf
from tidemark.operators.skew import lookup_join
from tidemark.sources.workspace import materialize

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_HASHES_TYPE = pa.list_(pa.int64())
_CONTENT_HASHES_TYPE = pa.struct({"entities": _HASHES_TYPE, "terms": _HASHES_TYPE})
_TERM_COUNTS_SCHEMA = pa.schema({"term": pa.int64(), "term_docs": pa.int64()})
_SANITISED_TYPE = pa.struct({"spans": _SPANS_TYPE, "sanitised": pa.string()})

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"
_STEM_LENGTH = 3


def sanitise(
    docs: DataFrame, *, max_disclosure: float = 0.9, min_support: int = 1
) -> DataFrame:
    """Add the ``sanitised`` version of each ``text`` and the original ``spans`` that were changed.

    Spans are (kind, start, end) in code points: identifiers sorted by kind and start, followed by
    ``generalised`` and then ``removed`` terms. Identifiers become placeholders such as ``[EMAIL]``.
    A term is a lower-cased word with surrounding punctuation stripped. It is rewritten in documents
    containing an entity if it discloses at least the fraction ``max_disclosure`` of that entity's
    information and the two co-occur in at least ``min_support`` distinct texts. The default of 1
    also protects people mentioned only once, at the cost of redacting the rarest words in those
    documents. Frequencies are computed over all documents.

    Documents without identifiers are unchanged and never shuffled; a null text stays null, with no
    spans. Texts are scanned in full regardless of length. Each row's result depends only on its
    text and the corpus, so ids may be null or duplicated. Input columns named like the two result
    columns are replaced and all others pass through. Empty input produces empty output.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("max_disclosure must be above 0 and at most 1")
    spark = docs.sparkSession
    rows = carry(docs, text=F.col("text"))
    has_pii = make_text_udf(spark, _has_identifier, pa.bool_())("text")
    pii_docs = materialize(rows.where(has_pii).drop("text"), "exposed")
    pii_docs = pii_docs.withColumn("text", F.col(ROW)["text"]).withColumn(
        "content", F.md5("text")
    )

    term_counts = map_chunks(docs.select("text"), _count_terms, _TERM_COUNTS_SCHEMA)
    term_counts = term_counts.groupBy("term").agg(F.sum("term_docs").alias("term_docs"))
    distinct_texts = pii_docs.groupBy("content").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    hashes = make_text_udf(spark, _hash_entities_and_terms, _CONTENT_HASHES_TYPE)(
        "text"
    ).alias("found")
    distinct_texts = distinct_texts.select("content", "copies", hashes).select(
        "content", "copies", "found.*"
    )
    revealing = _find_revealing_terms(
        materialize(distinct_texts, "mentions"),
        term_counts,
        docs.count(),
        max_disclosure,
        min_support,
    )

    sanitise_udf = F.arrow_udf(_sanitise_texts, from_arrow_type(_SANITISED_TYPE))
    changed = lookup_join(pii_docs, revealing, ["content"], "left")
    changed = changed.select(
        ROW, sanitise_udf("text", "revealing").alias("new")
    ).select(ROW, "new.*")
    empty_spans = F.array().cast(from_arrow_type(_SPANS_TYPE)).alias("spans")
    unchanged = rows.where(~has_pii).select(
        ROW, empty_spans, F.col("text").alias("sanitised")
    )
    return unpack_rows(unchanged.unionByName(changed), "spans", "sanitised")


def _find_revealing_terms(
    texts: DataFrame,
    term_counts: DataFrame,
    total_docs: int,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    """Return the hashes of each text's ``revealing`` terms and stems, keyed by ``content`` hash.

    Entities that occur in exactly the same texts have identical statistics and form one cohort.
    This limits join fan-out: the terms of a long contact list with a few copies are paired with a
    few cohorts instead of every entity.
    """

    def is_revealing(cooccurrence_col: str) -> Column:
        """Check whether the term discloses at least ``max_disclosure`` of the entity's information."""
        entity_info = F.ln(total_docs / F.col("entity_docs"))
        residual_info = F.ln(F.col("term_docs") / F.col(cooccurrence_col))
        return residual_info <= (1 - max_disclosure) * entity_info

    mentions = texts.select("content", "copies", F.explode("entities").alias("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("content")).alias("cohort"),
        F.sum("copies").alias("entity_docs"),
        F.count("*").alias("support"),
    )
    protected = entity_stats.where(
        (F.col("support") >= min_support) & (F.col("entity_docs") < total_docs)
    )
    cohorts = lookup_join(mentions, protected, ["entity"]).select(
        "content", "cohort", "entity_docs"
    )
    cohorts = materialize(cohorts.distinct(), "cohorts")

    # Prune early: most terms are too common to reveal an entity even if they occur with every mention.
    max_entity_docs = cohorts.groupBy("content").agg(
        F.max("entity_docs").alias("entity_docs")
    )
    text_terms = join_with_auto_broadcast(texts, max_entity_docs, ["content"]).select(
        "content", "copies", "entity_docs", F.explode("terms").alias("term")
    )
    rare_terms = (
        lookup_join(text_terms, term_counts, ["term"])
        .where(is_revealing("entity_docs"))
        .drop("entity_docs")
    )
    candidates = materialize(
        rare_terms.join(cohorts, "content").where(is_revealing("entity_docs")), "pairs"
    )
    revealing_pairs = (
        candidates.groupBy("cohort", "entity_docs", "term", "term_docs")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("support"))
        .where((F.col("support") >= min_support) & is_revealing("together"))
    )
    matches = lookup_join(
        candidates, revealing_pairs.select("cohort", "term"), ["cohort", "term"]
    )
    return matches.groupBy("content").agg(F.collect_set("term").alias("revealing"))


def _normalise_term(word: str) -> str:
    return word.strip(_PUNCTUATION).lower()


def _stem(term: str) -> str:
    """Generalise a term to its prefix. The trailing ``*`` prevents collisions with real terms."""
    return f"{term[:_STEM_LENGTH]}*"


def _has_identifier(texts: pa.Array) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    confirmed = [
        bool(find_identifiers(text)) for text in texts.filter(is_candidate).to_pylist()
    ]
    return pc.replace_with_mask(
        is_candidate, is_candidate, pa.array(confirmed, pa.bool_())
    )


def _build_term_index(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all term and stem hashes, and distinct (text, hash) index pairs sorted by text."""
    terms = [_normalise_term(word) for word in words.distinct()]
    hashes = pa.array(
        np.concatenate([hash_strings(terms), hash_strings(map(_stem, terms))])
    )
    encoded = hashes.dictionary_encode()
    text_indices, codes = distinct_pairs(words.owners, words.codes)
    hash_indices = encoded.indices.to_numpy().reshape(2, -1)[:, codes].ravel()
    return encoded.dictionary.to_numpy(), *distinct_pairs(
        np.tile(text_indices, 2), hash_indices
    )


def _count_terms(texts: pa.Array) -> list[np.ndarray]:
    hashes, _, hash_indices = _build_term_index(split_words(texts))
    return [hashes, np.bincount(hash_indices, minlength=len(hashes))]


def _extract_entities(text: str) -> set[str]:
    return {
        canonicalise(kind, text[start:end])
        for kind, start, end in find_identifiers(text)
    }


def _hash_entities_and_terms(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct entities and of its distinct terms and stems."""
    entities = [hash_strings(_extract_entities(text)) for text in texts.to_pylist()]
    hashes, text_indices, hash_indices = _build_term_index(split_words(texts))
    offsets = text_indices.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    terms = pa.ListArray.from_arrays(offsets, hashes[hash_indices])
    return pa.StructArray.from_arrays(
        [pa.array(entities, _HASHES_TYPE), terms], type=_CONTENT_HASHES_TYPE
    )


def _sanitise_texts(texts: pa.Array, revealing: pa.Array) -> pa.Array:
    results = []
    for text, hashes in zip(texts.to_pylist(), revealing.to_pylist()):
        spans = find_identifiers(text)
        edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        for kind, start, end, replacement in sorted(
            _find_term_replacements(text, spans, hashes or [])
        ):
            spans.append((kind, start, end))
            edits.append((start, end, replacement))
        results.append((spans, replace_spans(text, edits)))
    return pa.array(results, _SANITISED_TYPE)


def _find_term_replacements(
    text: str, identifier_spans: list[tuple[str, int, int]], revealing: list[int]
) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, replacement) for each revealing term that overlaps no identifier."""
    if not revealing:
        return
    is_masked = np.zeros(len(text), bool)
    for _, start, end in identifier_spans:
        is_masked[start:end] = True
    words = list(re.finditer(WORD_PATTERN, text))
    terms = [_normalise_term(word[0]) for word in words]
    is_stem_safe = ~np.isin(hash_strings(map(_stem, terms)), revealing)
    for word_idx in np.flatnonzero(np.isin(hash_strings(terms), revealing)):
        word = words[word_idx]
        start = word.end() - len(word[0].lstrip(_PUNCTUATION))
        end = word.start() + len(word[0].rstrip(_PUNCTUATION))
        if start >= end or is_masked[start:end].any():
            continue
        if end - start > _STEM_LENGTH and is_stem_safe[word_idx]:
            yield "generalised", start, end, _stem(text[start:end])
        else:
            yield "removed", start, end, "[REMOVED]"
