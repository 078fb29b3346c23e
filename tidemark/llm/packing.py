"""Pack related documents into training sequences by BM25 retrieval (Staniszewski et al. 2023).

Each window starts with a seed document and is filled with its highest-scoring unused neighbours
from the whole corpus. A document that overflows is split, and its remainder seeds a later window.
Once all documents are used, the remainders are packed together. Duplicates of a document already
in the window rank last, as they would only teach the model to copy. The index is stored in shards
of bounded size and every seed searches all of them, so the cost is O(windows * documents).
"""

import os
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bm25 import CorpusStatistics, compute_term_frequencies
from tidemark.llm.frames import join_with_auto_broadcast
from tidemark.llm.retrieval import ShardedIndex, get_document_tokens
from tidemark.llm.tokens import CachingTokenizer
from tidemark.llm.windows import DocumentSegment, WindowPacker
from tidemark.llm.workers import map_chunks, make_text_udf
from tidemark.sources.workspace import scratch_folder, write_and_reload, new_work_path

_TOKENISED_TYPE = pa.struct(
    {"ids": pa.binary(), "doc_tokens": pa.int64(), "topic": pa.int32()}
)
_DOC_FREQUENCY_SCHEMA = pa.schema({"term": pa.int64(), "holders": pa.int64()})
_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset", "doc_no")

# Limits the size of the score matrix for shards of very short documents.
_SHARD_DOCUMENTS = 2048
_DOC_NUMBERS_PER_SHARD = 1 << 32
_PIECES_PER_WRITE = 1 << 17


def pack_related_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    *,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``window`` tokens, one row per segment.

    Each document is tokenised without special tokens and terminated with ``end_id``. A segment
    covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start`` and placed at
    ``offset`` in ``sequence_id``; ``ids`` stores them as little-endian unsigned 32-bit integers.
    Every token belongs to exactly one segment, and only the last sequence may be partial. Each
    task scores about ``shard_tokens`` tokens at a time.

    Null and blank texts produce only ``end_id``, and long texts span sequences. Every row is
    packed, including duplicates and rows with a null id; ``doc_no`` distinguishes their segments.
    Ties go to the smaller ``doc_no``, and results are deterministic unless duplicate rows fill a
    shard. Other columns are ignored, and empty input gives an empty result. The tokenizer's JSON
    file is only needed on the driver. The search runs eagerly when this function is called.
    """
    encoder = CachingTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    if window < 1 or not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError("window must be positive, and end_id in the vocabulary")
    id_type = encoder.id_type
    with scratch_folder(docs.sparkSession, "tokens") as folder:
        tokenised = write_and_reload(_tokenise(docs, encoder, end_id), f"{folder}/rows")
        corpus_stats, num_tokens = _compute_corpus_statistics(
            tokenised, id_type, encoder.vocabulary_size
        )
        placeholder_cols = (
            F.lit(None).cast("long").alias(name) for name in _PIECE_COLUMNS
        )
        schema = tokenised.select("doc_id", *placeholder_cols, "ids").schema
        if not num_tokens:
            return docs.sparkSession.createDataFrame([], schema)
        index = ShardedIndex(
            _with_shards(tokenised, shard_tokens), id_type, corpus_stats
        )

    def split_shard(shard: pa.Table, segments: pa.Table) -> pa.Table:
        return _split_shard_into_pieces(shard, segments, id_type)

    layout = _plan_layout(index, num_tokens, window).groupBy("shard")
    return (
        index.shards.groupBy("shard").cogroup(layout).applyInArrow(split_shard, schema)
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate ``pack_related_documents`` segments into ``doc_ids`` and ``ids`` per sequence."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = segments.groupBy("sequence_id").agg(ordered)
    return grouped.select(
        "sequence_id", F.col("pieces.doc_id").alias("doc_ids"), ids.alias("ids")
    )


def pad_sequences(packed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Right-pad ``assemble_sequences`` rows to ``window`` tokens and add the unpadded ``length``.

    Sequences whose length is a power of two are left unpadded, since they can be batched with
    others of the same length.
    """
    length = F.shiftright(F.length("ids"), 2)
    padded = F.rpad("ids", F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little")))
    skip_padding = (F.bit_count(length) == 1) | (length >= window)
    ids = F.when(skip_padding, F.col("ids")).otherwise(padded)
    return packed.withColumns({"length": length, "ids": ids})


def _tokenise(docs: DataFrame, encoder: CachingTokenizer, end_id: int) -> DataFrame:
    """Return each document's token ``ids``, token count and ``topic`` (the MinHash of its ids)."""
    # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenise(texts: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, offsets = broadcast_encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        hashes = (
            np.random.default_rng(0)
            .permutation(broadcast_encoder.value.vocabulary_size)
            .astype(np.int32)
        )
        hashes[end_id] = len(hashes)
        documents = [
            ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        topics = np.minimum.reduceat(hashes[ids], offsets[:-1])
        return pa.StructArray.from_arrays(
            [documents, np.diff(offsets), topics], type=_TOKENISED_TYPE
        )

    tokens = make_text_udf(docs.sparkSession, tokenise, _TOKENISED_TYPE)("text").alias(
        "tokens"
    )
    tokenised = docs.select("doc_id", tokens).select("doc_id", "tokens.*")
    return tokenised.withColumns(
        {"lot": F.xxhash64("doc_id", "ids"), "row_no": F.monotonically_increasing_id()}
    )


def _deserialise_token_ids(
    ids: pa.Array | pa.ChunkedArray, id_type: np.dtype
) -> list[np.ndarray]:
    return [np.frombuffer(document, id_type) for document in ids.to_pylist()]


def _compute_corpus_statistics(
    tokenised: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> tuple[CorpusStatistics, int]:
    """Return the corpus statistics (one entry per vocabulary term) and the total token count."""

    def count_doc_freqs(ids: pa.Array) -> list[np.ndarray]:
        doc_freqs = np.bincount(
            compute_term_frequencies(_deserialise_token_ids(ids, id_type))[0]
        )
        return [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    counts = map_chunks(tokenised.select("ids"), count_doc_freqs, _DOC_FREQUENCY_SCHEMA)
    counts = counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[counts["term"].to_numpy()] = counts["holders"].to_numpy()
    num_docs, num_tokens = tokenised.agg(F.count("*"), F.sum("doc_tokens")).first()
    return CorpusStatistics.of(doc_freqs, num_docs, num_tokens or 0), num_tokens or 0


def _with_shards(tokenised: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign rows to shards by range-partitioning topics on their cumulative load.

    A row's hash (``lot``) sets its position within its topic's range, so hot topics split evenly.
    Duplicate rows share a hash; if they would fill a shard on their own, they are hashed by row
    number instead. The vocabulary size bounds the number of topics, and therefore the size of the
    unpartitioned window and the broadcast.
    """
    load = F.greatest("doc_tokens", F.lit(shard_tokens // _SHARD_DOCUMENTS))
    topics = tokenised.groupBy("topic").agg(F.sum(load).alias("load"))
    topics = topics.withColumn("end", F.sum("load").over(Window.orderBy("topic")))
    duplicate_loads = tokenised.groupBy("lot").agg(
        (F.sum(load) - F.max(load)).alias("flood")
    )
    flagged = join_with_auto_broadcast(
        tokenised,
        duplicate_loads.filter(F.col("flood") > shard_tokens),
        ["lot"],
        "left",
    )
    row_hash = F.when(F.isnull("flood"), F.col("lot")).otherwise(F.xxhash64("row_no"))
    position = F.col("end") - 1 - F.pmod(row_hash, F.col("load"))
    joined = flagged.join(F.broadcast(topics), "topic")
    return joined.select(
        "doc_id", "ids", F.floor(position / shard_tokens).alias("shard")
    )


def _plan_layout(index: ShardedIndex, num_tokens: int, window: int) -> DataFrame:
    """Return all segments without token ids. ``doc`` is the document's index within its ``shard``."""
    spark = index.shards.sparkSession
    folder = new_work_path(spark, "layout")
    segments = WindowPacker(index, num_tokens, window).pieces()
    row_type = (np.int64, len(DocumentSegment._fields))
    while len(batch := np.fromiter(islice(segments, _PIECES_PER_WRITE), row_type)):
        columns = dict(zip(DocumentSegment._fields, batch.T))
        shards = index.firsts.searchsorted(columns["doc"], "right") - 1
        columns |= {
            "shard": index.names[shards],
            "doc": columns["doc"] - index.firsts[shards],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(folder, mode="append")
    return spark.read.parquet(folder)


def _split_shard_into_pieces(
    shard: pa.Table, segments: pa.Table, id_type: np.dtype
) -> pa.Table:
    doc_indices, starts, lengths = (
        segments[name].to_numpy() for name in ("doc", "start", "length")
    )
    documents = get_document_tokens(
        doc_indices, shard["sizes"][0].as_py(), shard["ids"][0].as_py(), id_type
    )
    token_slices = (
        ids[start:end] for ids, start, end in zip(documents, starts, starts + lengths)
    )
    return pa.table(
        {
            "doc_id": shard["doc_ids"][0].values.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": [len(ids) for ids in documents],
            "sequence_id": segments["sequence_id"],
            "offset": segments["offset"],
            "doc_no": shard["shard"][0].as_py() * _DOC_NUMBERS_PER_SHARD + doc_indices,
            "ids": pa.array(
                [ids.astype("<u4").tobytes() for ids in token_slices], pa.binary()
            ),
        }
    )
