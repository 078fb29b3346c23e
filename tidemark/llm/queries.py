"""Predefined queries that take (spark, data_dir) and run each operator on a full stored table."""

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import identifiers, spans, warc
from tidemark.llm.jaccard_join import group_by_jaccard
from tidemark.llm.mixing import mix_sources
from tidemark.llm.neighbours import find_nearest_neighbours
from tidemark.llm.packing import pack_related_documents
from tidemark.llm.quality import score_quality
from tidemark.llm.sanitising import sanitise
from tidemark.llm.secret_scan import PATTERN_KINDS, scan_corpus
from tidemark.llm.sharding import assign_shards, equal_shard_weights, shard_for_key
from tidemark.sources.tables import table_path
from tidemark.sources.workspace import materialize, new_work_path

_NUM_SHARDS = 16
_NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20
_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents that have no URL, using ``source`` as the host and ``lang`` as the path."""
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_idx % 3 + 1)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences; return pieces with checksums and ``ids`` last."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    return pack_related_documents(docs, tokenizer_file, _EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_no",
        "ids",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag with its overall, text and site quality scores."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score_cols = ("quality_score", "text_score", "host_share", "path_share")
    return score_by_source(docs, labels).select("doc_id", "keep", *score_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a mixture the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).taken()


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, position in 16 shards and shard after scaling to 17."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    records = materialize(records, "manifest")
    sharded = assign_shards(
        records, equal_shard_weights(_NUM_SHARDS), tiebreak=["size", "text_crc32"]
    )
    return sharded.withColumn(
        "grown_shard",
        shard_for_key(F.col("doc_id"), equal_shard_weights(_NUM_SHARDS + 1)),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 90% Jaccard similarity of 3-word shingles."""
    return group_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), width=3, percent=90
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 of all vectors by inner product for each id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, _NUM_NEIGHBOURS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal identifiers and of terms that would reveal them."""
    sanitised = sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sanitised.select("doc_id", *_span_report_columns(identifiers.KINDS))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and the log10 guess count of its strongest secret."""
    docs = read_corpus_table(spark, data_dir, "documents")
    max_log10_guesses = F.array_max("spans.log10_guesses").alias("max_log10_guesses")
    scanned = scan_corpus(docs)
    return scanned.select(
        "doc_id", *_span_report_columns(PATTERN_KINDS), max_log10_guesses
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` or a work directory, and list their records."""
    output_dir = output or new_work_path(spark, "archives")
    records = warc.build_response_records(
        read_corpus_table(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    warc.write_deduplicated(records, output_dir)
    headers = materialize(
        warc.read_archives(spark, output_dir, payloads=False), "headers"
    )
    resolved = warc.resolve_revisits(headers)
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _span_report_columns(kinds: Sequence[str]) -> list[Column]:
    """Build a span count for each of ``kinds``, a digest of those spans, and a list of all spans."""
    return [
        *(
            F.size(spans.filter_spans_by_kind("spans", [k]))
            .cast("long")
            .alias(f"n_{k}")
            for k in kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_spans_by_kind("spans", kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans("spans").alias("spans"),
    ]
