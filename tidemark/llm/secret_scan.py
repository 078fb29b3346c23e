"""Detect secrets by pattern matching and by estimating how hard candidate values are to guess.

Fixed patterns match common secret formats. Looser contexts (more key names, prose, flags, URLs,
values with any symbols) would also match placeholders and ordinary words, so those values are only
reported if their guess cost is high. The attack dictionary is the corpus vocabulary by frequency.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.llm.frames import (
    ROW,
    join_with_auto_broadcast,
    carry,
    unpack_rows,
    with_offsets,
)
from tidemark.llm.guess_cost import (
    LONGEST_PATTERN,
    SHORTEST_PATTERN,
    WEAK_VALUES,
    GuessCostEstimator,
    iter_candidate_words,
)
from tidemark.llm.spans import replace_spans
from tidemark.llm.words import split_words
from tidemark.llm.workers import iter_chunks, map_chunks, make_text_udf
from tidemark.sources.workspace import materialize

PATTERN_KINDS = ("assign", "access", "hex")
_KINDS = (*PATTERN_KINDS, "credential")

# Maps each fixed-pattern kind to its regex and minimum value length.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile("(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("(?P<value>[0-9a-f]{24,})"), 24),
}

_KEY_NAME_PATTERN = (
    "password|passwd|passphrase|passcode|passwort|kennwort|contraseña|mot de passe|pwd|secret"
    "|token|credentials?|(?:api|access|private|secret|auth)[ _-]?key"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CREDENTIAL_PATTERN = re.compile(
    rf"""(?:{_KEY_NAME_PATTERN})["']?(?:[ \t]*+(?:=>|:=|[:=])| is\b:?)[ \t]*+{_VALUE_PATTERN}"""
    rf"|--(?:{_KEY_NAME_PATTERN}) ++{_VALUE_PATTERN}"
    rf"|\bbearer ++{_VALUE_PATTERN}"
    r"|://[^\s/:@]*+:([^\s/@]++)@",
    re.IGNORECASE,
)
# Every text with a finding matches this pattern, so a DFA can cheaply rule out most texts.
_PREFILTER_PATTERN = f"AKIA|[0-9a-f]{{24}}|://[^/]*@|(?i:{_KEY_NAME_PATTERN}|bearer)"

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "log10_guesses": pa.float64(),
        "patterns": pa.list_(pa.string()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(_FINDING_TYPE), "redacted": pa.string()}
)
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "uses": pa.int64()})
_WORDS_PER_BATCH = 1 << 16


class Finding(NamedTuple):
    """A secret's span. The value begins at ``value_start``; ``patterns`` guess it most cheaply."""

    kind: str
    start: int
    end: int
    value_start: int
    log10_guesses: float
    patterns: list[str]


def get_frequent_words(docs: DataFrame, count: int = 30_000) -> list[str]:
    """Return the ``count`` most frequent words, lowercased, breaking ties in code point order.

    Pass the result to ``scan_secrets`` to scan other texts. ``scan_corpus`` does not need it.
    """
    sorted_counts = _aggregate_word_counts(docs).orderBy(F.desc("uses"), "word")
    return sorted_counts.limit(count).toArrow()["word"].to_pylist()


def scan_corpus(docs: DataFrame, min_log10_guesses: float = 7.0) -> DataFrame:
    """Scan like ``scan_secrets``, using the full vocabulary of ``docs`` ranked by frequency.

    The vocabulary stays in a table, and each text is joined to the words in its candidate values.
    The texts are read three times, and shuffled only if too many have candidates for a broadcast.
    """

    def scan(texts: pa.Array, word_ranks: pa.Array) -> pa.Array:
        def get_estimator(row: int) -> GuessCostEstimator:
            return GuessCostEstimator(
                places=dict(word_ranks[offset + row].as_py() or ())
            )

        offset, results = 0, []
        for chunk in iter_chunks(texts):
            results.append(_scan_texts(chunk, get_estimator, min_log10_guesses))
            offset += len(chunk)
        return pa.concat_arrays(results)

    ranked = _rank_words(docs)
    # Hash collisions are harmless: colliding texts just get correct ranks for some extra words.
    digest = F.xxhash64("text")
    lookup_words = docs.select(digest, "text").mapInArrow(
        _extract_lookup_words, "digest long, word string"
    )
    rank_map = F.map_from_entries(F.collect_set(F.struct("word", "place")))
    ranks_by_digest = (
        lookup_words.distinct()
        .join(ranked, "word")
        .groupBy("digest")
        .agg(rank_map.alias("places"))
    )
    joined = join_with_auto_broadcast(
        carry(docs, digest=digest), ranks_by_digest, ["digest"], "left"
    )
    scan_result = F.arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))(
        F.col(ROW)["text"], "places"
    )
    return _with_scan_results(joined, scan_result)


def scan_secrets(
    docs: DataFrame, words: Sequence[str], min_log10_guesses: float = 7.0
) -> DataFrame:
    """Add the secrets found in each ``text`` as ``spans`` and the masked text as ``redacted``.

    Spans are ``Finding`` structs with code point offsets, sorted by start and kind. The kinds
    ``assign`` (starting at the key name), ``access`` and ``hex`` are always reported. A
    ``credential`` is any other value in a credential context whose guess cost reaches
    ``min_log10_guesses``, using ``words`` (most likely first) as the attack dictionary. Values are
    replaced with ``[SECRET]``; key names are preserved.

    Texts and values of any length are scanned in full, without a shuffle. A null text has no spans
    and stays null. Rows are processed independently, so ids may be null or duplicated. Existing
    result columns are overwritten and all others pass through. Empty input gives empty output.
    """
    estimator = GuessCostEstimator(words)

    def scan(texts: pa.Array) -> pa.Array:
        return _scan_texts(texts, lambda _: estimator, min_log10_guesses)

    scan_result = make_text_udf(docs.sparkSession, scan, _SCAN_RESULT_TYPE)(
        F.col(ROW)["text"]
    )
    return _with_scan_results(carry(docs), scan_result)


def find_secrets(
    text: str, estimator: GuessCostEstimator, min_log10_guesses: float
) -> list[Finding]:
    findings, ratings = [], {}
    for kind, start, value_span in _find_candidates(text):
        is_new = value_span not in ratings
        if is_new:
            ratings[value_span] = estimator.rate(text[slice(*value_span)])
        if kind in PATTERN_KINDS or (
            is_new and ratings[value_span].cost >= min_log10_guesses
        ):
            findings.append(
                Finding(kind, start, value_span[1], value_span[0], *ratings[value_span])
            )
    return sorted(
        findings, key=lambda finding: (finding.start, _KINDS.index(finding.kind))
    )


def _scan_texts(
    texts: pa.Array,
    get_estimator: Callable[[int], GuessCostEstimator],
    min_log10_guesses: float,
) -> pa.Array:
    results = [([], None)] * len(texts)
    for row, text in _prefilter_texts(texts):
        if findings := find_secrets(text, get_estimator(row), min_log10_guesses):
            edits = (
                (finding.value_start, finding.end, "[SECRET]") for finding in findings
            )
            results[row] = (findings, replace_spans(text, edits))
    return pa.array(results, _SCAN_RESULT_TYPE)


def _with_scan_results(packed_rows: DataFrame, scan_result: Column) -> DataFrame:
    scanned = packed_rows.select(ROW, scan_result.alias("found"))
    redacted = F.coalesce("found.redacted", F.col(ROW)["text"]).alias("redacted")
    return unpack_rows(
        scanned.select(ROW, "found.spans", redacted), "spans", "redacted"
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield row, texts[row].as_py()


def _find_candidates(text: str) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Yield (kind, start, value span) for every match, fixed patterns first."""
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match["value"]) >= min_length:
                yield kind, match.start(), match.span("value")
    for match in _CREDENTIAL_PATTERN.finditer(text):
        yield "credential", match.start(match.lastindex), match.span(match.lastindex)


def _extract_lookup_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each (digest, text) row, yield the words the estimator may look up in its candidates."""
    for batch in batches:
        digests = batch.column(0).to_pylist()
        pairs = (
            (digests[row], word)
            for row, text in _prefilter_texts(batch.column(1))
            for value in {text[slice(*span)] for _, _, span in _find_candidates(text)}
            for word in iter_candidate_words(value)
        )
        for chunk in batched(pairs, _WORDS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*set(chunk)))), ["digest", "word"])


def _rank_words(docs: DataFrame) -> DataFrame:
    """Rank each ``word`` as ``place``, by frequency and then code point, excluding weak values."""
    counts = materialize(
        _aggregate_word_counts(docs).where(~F.col("word").isin(WEAK_VALUES)), "words"
    )
    # Most words occur only once, so also bucket by prefix to avoid skew.
    bucket = F.struct(
        (-F.col("uses")).alias("rarity"), F.substring("word", 1, 2).alias("prefix")
    )
    single_group = counts.withColumn("list", F.lit(0))
    return with_offsets(
        single_group, "place", F.lit(1), "list", bucket, ["word"]
    ).select("word", "place")


def _aggregate_word_counts(docs: DataFrame) -> DataFrame:
    partial_counts = map_chunks(docs.select("text"), _count_words, _WORD_COUNTS_SCHEMA)
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _count_words(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts)
    normalised = pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, string.punctuation)
    ).dictionary_encode()
    counts = np.bincount(
        normalised.indices.to_numpy()[words.codes], minlength=len(normalised.dictionary)
    )
    lengths = pc.utf8_length(normalised.dictionary).to_numpy()
    is_word = pc.utf8_is_alpha(normalised.dictionary).to_numpy(zero_copy_only=False)
    is_word &= (lengths >= SHORTEST_PATTERN) & (lengths <= LONGEST_PATTERN)
    return [normalised.dictionary.filter(is_word), pa.array(counts[is_word])]
