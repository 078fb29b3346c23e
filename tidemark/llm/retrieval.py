"""Exact BM25 search over a full corpus using a sharded index."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    Postings,
    QueryBatch,
    WeightedTerms,
    get_document_terms,
)
from tidemark.llm.grouping import cluster_documents
from tidemark.llm.words import lengths_to_offsets, sorted_distinct
from tidemark.sources.workspace import materialize, session_settings

# A hit is one int64: the score in the high 32 bits, this minus the document number in the low 32.
_LAST_NUMBER = (1 << 32) - 1
_HIT = np.dtype([("number", "<u4"), ("grade", "<i4")])
_NO_HIT = np.iinfo(np.int64).min
# Maximum number of random buckets ("hands") per shard. They spread each seed's hits across tasks.
_MOST_HANDS = 16
# Each task keeps its expected share of a seed's hits plus this many standard deviations.
_SPARE_DEVIATIONS = 6
# Approximate number of shards that a task reclusters at once, which bounds its memory use.
_SHARDS_PER_RUN = 64
# Above either limit, hits are merged on the executors before being collected to the driver.
_MOST_COLLECTED_TASKS = 8
_MOST_UNMERGED_HITS = 1 << 20
_SEEDS_PER_BLOCK = 64
# Each row is a whole shard, so Spark's default batches would hold hundreds of megabytes.
_ONE_SHARD_AT_A_TIME = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "parquet.block.row.count.limit": "8",
}
# Each file holds one task's data. Splitting or combining files by size would skew the partitions.
_WHOLE_FILES = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
# A search is collected only once, so clean up its shuffle files without waiting for GC.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class DocumentMetadata:
    """Token counts and content hashes for the sorted document numbers in ``docs``."""

    docs: np.ndarray
    sizes: np.ndarray
    contents: np.ndarray

    def __getitem__(self, doc: int) -> tuple[int, int]:
        position = self.docs.searchsorted(doc)
        return int(self.sizes[position]), int(self.contents[position])


class ShardedIndex:
    """A BM25 index of documents (doc_id, ids, shard), numbered from 0 by shard, id and content.

    ``shards`` has one row per shard, and ``firsts`` holds each shard's first document number.
    """

    def __init__(
        self, docs: DataFrame, id_type: np.dtype, corpus: CorpusStatistics
    ) -> None:
        binary_cols = (F.lit(b"").alias(name) for name in ("sizes", "contents", "ids"))
        schema = docs.select(
            "shard", F.array("doc_id").alias("doc_ids"), *binary_cols
        ).schema
        grouped = docs.withColumn("content", F.xxhash64("ids")).groupBy("shard")
        shards = grouped.applyInArrow(
            lambda shard: _serialise_shard(shard, id_type), schema
        )
        self.shards = materialize(shards, "index")
        doc_counts = sorted(self.shards.select("shard", F.size("doc_ids")).collect())
        self.names = np.array([shard for shard, _ in doc_counts], np.int64)
        self.firsts = lengths_to_offsets([count for _, count in doc_counts])
        self.documents = int(self.firsts[-1])
        if self.documents > _LAST_NUMBER:
            raise ValueError(f"an index holds at most {_LAST_NUMBER} documents")
        self._id_type, self._corpus = id_type, corpus
        self._context = docs.sparkSession.sparkContext
        self._tasks = min(self._context.defaultParallelism, len(doc_counts))
        self._hands = min(self._tasks, _MOST_HANDS)

    def search(
        self,
        seeds: Sequence[int],
        demoted_hashes: Sequence[Collection[int]],
        candidate_mask: np.ndarray,
        top_k: int,
    ) -> np.ndarray:
        """Return the ``top_k`` documents in ``candidate_mask`` for each seed document, best first.

        Documents whose content hash is in the seed's entry of ``demoted_hashes`` rank last. Ties go
        to the lower document number. Each task keeps only slightly more than its expected share of
        the hits; if any task may have dropped a result, the search is retried with ``top_k`` each.
        """
        seeds_by_hash = {}
        for seed_idx, content_hashes in enumerate(demoted_hashes):
            for content_hash in content_hashes:
                seeds_by_hash.setdefault(content_hash, []).append(seed_idx)
        request = *self._terms_of(seeds), seeds_by_hash, np.packbits(candidate_mask)
        top_k = min(top_k, int(np.count_nonzero(candidate_mask)))
        expected_hits = top_k / self._hands
        hits_per_task = min(
            math.ceil(expected_hits + _SPARE_DEVIATIONS * math.sqrt(expected_hits)),
            top_k,
        )
        ranked = self._rank(request, len(seeds), top_k, hits_per_task)
        if ranked["docs"].null_count:
            ranked = self._rank(request, len(seeds), top_k, top_k)
        return _concatenate_parts(ranked, np.uint32).reshape(len(seeds), -1)

    def describe(self, docs: np.ndarray) -> DocumentMetadata:
        """Look up the token count and content hash of each given document."""

        def select_metadata(
            shards: Iterator[dict], requested_docs: np.ndarray
        ) -> Iterator[dict]:
            for shard in shards:
                yield {
                    "facts": [_facts(shard)[_places(requested_docs, shard)].tobytes()]
                }

        requested_docs = sorted_distinct(docs.ravel()).astype(np.int64)
        with self._visit(
            self._weighted.select("facts"),
            select_metadata,
            requested_docs,
            "facts binary",
        ) as metadata_df:
            metadata = np.concatenate(
                [_facts(part) for part in metadata_df.toArrow().to_pylist()]
            )
        return DocumentMetadata(*metadata.T.take(np.argsort(metadata[:, 0]), axis=1))

    def _rank(
        self, request: tuple, count: int, top_k: int, hits_per_task: int
    ) -> pa.Table:
        """Merge each task's best ``hits_per_task`` hits into the top k for each block of seeds.

        A block's result is null if any task may have dropped one of its top-k documents.
        """
        id_type, corpus = self._id_type, self._corpus

        def search_partition(shards: Iterator[dict], request: tuple) -> Iterator[dict]:
            terms, offsets, seeds_by_hash, packed_mask = request
            candidate_mask = np.unpackbits(packed_mask)
            queries = QueryBatch(terms, offsets, corpus)
            top_hits = _TopKHits(count, hits_per_task)
            for shard in shards:
                docs, _, content_hashes = _facts(shard).T
                positions = np.flatnonzero(candidate_mask[docs])
                if not len(positions):
                    continue
                index = Bm25Index(
                    Postings(*_deserialise_postings(shard, id_type)), corpus
                )
                seed_indices, scores = index.contenders(
                    queries, top_hits.floors(), positions
                )
                # Non-negative floats sort in the same order as their integer bit patterns.
                score_bits = scores.view(np.int32)
                row_by_seed = np.full(count, -1)
                row_by_seed[seed_indices] = np.arange(len(seed_indices))
                for column, content_hash in enumerate(
                    content_hashes[positions].tolist()
                ):
                    if content_hash in seeds_by_hash:
                        demoted_rows = row_by_seed[seeds_by_hash[content_hash]]
                        score_bits[demoted_rows[demoted_rows >= 0], column] = -1
                top_hits.add(seed_indices, docs[positions], score_bits)
            for block_start in range(0, count, _SEEDS_PER_BLOCK):
                hits = top_hits.hits[block_start : block_start + _SEEDS_PER_BLOCK]
                yield {"block": [block_start], "hits": [hits.tobytes()]}

        def merge_hits(parts: pa.Table) -> pa.Table:
            hits = [
                np.frombuffer(p.as_buffer(), np.int64).reshape(-1, hits_per_task)
                for p in parts["hits"]
            ]
            top_hits = np.sort(_select_top_k(np.hstack(hits), top_k))[:, ::-1]
            max_cutoffs = np.max([part.min(axis=1) for part in hits], axis=0)
            is_exact = (
                top_hits.shape[1] == top_k and (max_cutoffs <= top_hits[:, -1]).all()
            )
            docs = (
                (_LAST_NUMBER - top_hits.astype(np.uint32)).tobytes()
                if is_exact
                else None
            )
            return pa.table(
                {"block": parts["block"][:1], "docs": pa.array([docs], pa.binary())}
            )

        num_unmerged_hits = count * self._tasks * hits_per_task
        with self._visit(
            self._weighted, search_partition, request, "block long, hits binary"
        ) as hits_df:
            if (
                self._tasks > _MOST_COLLECTED_TASKS
                or num_unmerged_hits > _MOST_UNMERGED_HITS
            ):
                blocks = hits_df.repartition(self._tasks, "block").groupBy("block")
                return blocks.applyInArrow(
                    merge_hits, "block long, docs binary"
                ).toArrow()
            parts = hits_df.toArrow()
            block_starts = range(0, count, _SEEDS_PER_BLOCK)
        blocks = (
            parts.filter(parts["block"].to_numpy() == start) for start in block_starts
        )
        return pa.concat_tables(map(merge_hits, blocks))

    @cached_property
    def _weighted(self) -> DataFrame:
        """Shards of postings, materialized so that searches do not have to reread the tokens.

        Documents are randomly distributed across tasks, which keeps the load balanced as topics
        drop out of the candidate set. Each task clusters its documents into shards by similarity.
        The highest-weight shards come first, as their hits raise the threshold for later shards.
        """
        id_type = self._id_type
        corpus = self._corpus
        num_tasks = self._tasks
        num_buckets = self._hands
        num_runs = math.ceil(len(self.names) / (num_tasks * _SHARDS_PER_RUN))

        def split_into_buckets(
            shards: Iterator[dict], shard_layout: tuple
        ) -> Iterator[dict]:
            shard_ids, shard_offsets = shard_layout
            for shard in shards:
                shard_idx = int(shard_ids.searchsorted(shard["shard"]))
                sizes, content_hashes = (
                    np.frombuffer(shard[n], np.int64) for n in ("sizes", "contents")
                )
                metadata = np.column_stack(
                    [
                        shard_offsets[shard_idx] + np.arange(len(sizes)),
                        sizes,
                        content_hashes,
                    ]
                )
                permutation = np.random.default_rng(shard_idx).permutation(len(sizes))
                for bucket in range(min(num_buckets, len(sizes))):
                    positions = permutation[bucket::num_buckets]
                    documents = get_document_tokens(
                        positions, shard["sizes"], shard["ids"], id_type
                    )
                    terms, weights, offsets = WeightedTerms.of(documents, corpus)
                    yield {
                        "task": [
                            (shard_idx + bucket * num_tasks // num_buckets) % num_tasks
                        ],
                        "run": [shard_idx // num_tasks % num_runs],
                        "turn": [shard_idx],
                        "hand": [bucket],
                        "facts": [metadata[positions].tobytes()],
                        "terms": [terms.astype(id_type).tobytes()],
                        "weights": [weights.tobytes()],
                        "offsets": [offsets.tobytes()],
                    }

        def merge_buckets(bucket_table: pa.Table) -> pa.Table:
            return _merge_into_shards(bucket_table, id_type, corpus)

        keys_ddl = "task long, run long, turn long, hand long"
        schema = f"{keys_ddl}, {_binary_schema_ddl('facts', *WeightedTerms._fields)}"
        with self._visit(
            self.shards, split_into_buckets, (self.names, self.firsts), schema
        ) as buckets_df:
            buckets_df = buckets_df.withColumn("task", F.col("task").cast("int"))
            grouped = buckets_df.repartitionById(num_tasks, "task").groupBy(
                "task", "run"
            )
            shards = grouped.applyInArrow(
                merge_buckets, _binary_schema_ddl("facts", *Postings._fields)
            )
            return materialize(shards, "weights")

    def _terms_of(self, docs: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each given document's distinct terms, concatenated in order, and their offsets."""
        id_type = self._id_type

        def extract_terms(
            shards: Iterator[dict], requested_docs: np.ndarray
        ) -> Iterator[dict]:
            doc_numbers, terms = [], []
            for shard in shards:
                if len(positions := _places(requested_docs, shard)):
                    doc_numbers += _facts(shard)[positions, 0].tolist()
                    terms += [
                        array.tobytes()
                        for array in get_document_terms(
                            positions, *_deserialise_postings(shard, id_type)
                        )
                    ]
            if doc_numbers:
                yield {"docs": [doc_numbers], "terms": [terms]}

        postings_df = self._weighted.drop("weights", "totals")
        schema = "docs array<long>, terms array<binary>"
        with self._visit(
            postings_df, extract_terms, np.unique(docs), schema
        ) as terms_df:
            columns = [
                column.combine_chunks().flatten()
                for column in terms_df.toArrow().columns
            ]
        terms_by_doc = dict(zip(*(column.to_pylist() for column in columns)))
        term_arrays = [np.frombuffer(terms_by_doc[doc], id_type) for doc in docs]
        return np.concatenate(term_arrays), lengths_to_offsets(
            [len(array) for array in term_arrays]
        )

    @contextmanager
    def _visit(
        self, shards: DataFrame, partition_func: Callable, payload: object, schema: str
    ) -> Iterator[DataFrame]:
        """Broadcast ``payload`` and yield the result of ``partition_func`` on each task's shards.

        Each row collected inside the context is a separate Arrow batch and costs kilobytes, so
        ``partition_func`` must pack its results into one row per shard or block, not per document.
        """
        broadcast = self._context.broadcast(payload)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
            yield from map(pa.record_batch, partition_func(rows, broadcast.value))
            pa.default_memory_pool().release_unused()

        settings = _ONE_SHARD_AT_A_TIME | _WHOLE_FILES | _FREE_SHUFFLE_FILES
        try:
            with session_settings(shards.sparkSession, settings):
                yield shards.drop("doc_ids").coalesce(self._tasks).mapInArrow(
                    map_partition, schema
                )
        finally:
            broadcast.destroy()


class _TopKHits:
    """Tracks the ``top_k`` best ``hits`` per seed, with the lowest-ranked in the first column."""

    def __init__(self, seeds: int, top_k: int) -> None:
        self.hits = np.full((seeds, top_k), _NO_HIT, "<i8")

    def floors(self) -> np.ndarray:
        """Return the minimum score a document needs to enter each seed's top k."""
        return np.maximum(self.hits.view(_HIT)["grade"][:, 0], 0).view(np.float32)

    def add(self, seeds: np.ndarray, docs: np.ndarray, score_bits: np.ndarray) -> None:
        encoded_docs = _LAST_NUMBER - docs
        for start in range(0, len(seeds), _SEEDS_PER_BLOCK):
            rows = seeds[start : start + _SEEDS_PER_BLOCK]
            hits = np.empty((len(rows), len(docs) + self.hits.shape[1]), "<i8")
            hits[:, : len(docs)], hits[:, len(docs) :] = encoded_docs, self.hits[rows]
            hits.view(_HIT)["grade"][:, : len(docs)] = score_bits[
                start : start + len(rows)
            ]
            hits.partition(len(docs))
            self.hits[rows] = hits[:, len(docs) :]


def get_document_tokens(
    places: Sequence[int], sizes: bytes, ids: bytes, id_type: np.dtype
) -> list[np.ndarray]:
    """Return the token ids of the documents at the given positions in a serialised shard."""
    offsets = lengths_to_offsets(np.frombuffer(sizes, np.int64))
    tokens = np.frombuffer(ids, id_type)
    return [tokens[offsets[position] : offsets[position + 1]] for position in places]


def _serialise_shard(shard: pa.Table, id_type: np.dtype) -> pa.Table:
    sorted_shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids = sorted_shard["ids"].to_pylist()
    doc_ids = sorted_shard["doc_id"].combine_chunks()
    sizes = np.array(
        [len(np.frombuffer(document, id_type)) for document in ids], np.int64
    )
    return pa.table(
        {
            "shard": sorted_shard["shard"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], doc_ids),
            "sizes": [sizes.tobytes()],
            "contents": [sorted_shard["content"].to_numpy().tobytes()],
            "ids": [b"".join(ids)],
        }
    )


def _merge_into_shards(
    bucket_table: pa.Table, id_type: np.dtype, corpus: CorpusStatistics
) -> pa.Table:
    """Cluster a task's buckets into postings shards: one per bucket 0 received, at least one."""
    buckets = [
        {
            name: bucket_table[name][row].as_buffer()
            for name in ("facts", *WeightedTerms._fields)
        }
        for row in np.argsort(bucket_table["turn"].to_numpy()).tolist()
    ]
    metadata = np.concatenate([_facts(bucket) for bucket in buckets])
    documents = WeightedTerms.joined(
        [_deserialise_weighted_terms(bucket, id_type) for bucket in buckets]
    )
    shards = []
    for positions in cluster_documents(
        documents, max(bucket_table["hand"].to_pylist().count(0), 1)
    ):
        postings = Postings.of(documents.take(positions), corpus)
        postings = postings._replace(terms=postings.terms.astype(id_type))
        arrays = {"facts": metadata[positions], **postings._asdict()}
        shards.append(
            pa.table({name: [array.tobytes()] for name, array in arrays.items()})
        )
    return pa.concat_tables(shards)


def _binary_schema_ddl(*names: str) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _deserialise_weighted_terms(hand: dict, id_type: np.dtype) -> WeightedTerms:
    dtypes = {"terms": id_type, "weights": np.float32, "offsets": np.int64}
    return WeightedTerms(
        *(np.frombuffer(hand[name], dtype) for name, dtype in dtypes.items())
    )


def _facts(shard: dict) -> np.ndarray:
    """Return a shard's metadata as rows of (document number, token count, content hash)."""
    return np.frombuffer(shard["facts"], np.int64).reshape(-1, 3)


def _deserialise_postings(shard: dict, id_type: np.dtype) -> list[np.ndarray]:
    """Deserialise a shard's postings arrays, skipping columns that were not read."""
    position_type = np.min_scalar_type(len(_facts(shard)))
    dtypes = zip(
        Postings._fields, (id_type, np.int64, position_type, np.float32, np.float32)
    )
    return [
        np.frombuffer(shard[name], dtype) for name, dtype in dtypes if name in shard
    ]


def _places(docs: np.ndarray, shard: dict) -> np.ndarray:
    """Return the positions in the shard of any ``docs`` it contains. ``docs`` must be sorted."""
    shard_docs = _facts(shard)[:, 0]
    return np.flatnonzero(
        docs.searchsorted(shard_docs, "right") > docs.searchsorted(shard_docs)
    )


def _sort_values_by_key(parts: pa.Table) -> list[pa.Scalar]:
    """Return the second column's values sorted by the first column, without copying them."""
    keys, values = parts.columns
    return [values[row] for row in np.argsort(keys.to_numpy()).tolist()]


def _concatenate_parts(parts: pa.Table, kind: type) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(part.as_buffer(), kind) for part in _sort_values_by_key(parts)]
    )


def _select_top_k(hits: np.ndarray, top_k: int) -> np.ndarray:
    """Return the ``top_k`` best hits of each row, unsorted. Reorders each input row in place."""
    if hits.shape[1] <= top_k:
        return hits
    hits.partition(-top_k)
    return hits[:, -top_k:].copy()
