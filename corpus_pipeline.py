"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its output is written to Parquet and read back
as the next stage's input, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.mixing import mix_sources
from tidemark.llm.queries import (
    read_corpus_table,
    build_packed_pieces,
    assign_cyclic_weights,
    score_by_source,
)
from tidemark.llm.sanitising import sanitise
from tidemark.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts.

    Duplicate rows get the same classification. As in all stages, other columns may be null,
    columns outside ``DOCUMENT_COLUMNS`` are dropped, texts are processed in full, and empty input
    produces empty output.
    """
    scored_df = score_by_source(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )
    return scored_df.filter("keep").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Groups are connected components at 80% Jaccard similarity of 5-word shingles, so exact
    duplicates are removed too. Texts with no words never match and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them.

    No rows are dropped, and rows with nothing to mask are unchanged.
    """
    sanitised_df = sanitise(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
        F.col("n_chars")
    )
    masked_df = sanitised_df.withColumns(
        {"text": F.col("sanitised"), "n_chars": n_chars}
    )
    return masked_df.select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using the input word count as the total budget.

    A document appears under its original id once each time it is sampled, up to three times,
    trimmed to the sampled blocks. Texts with no words are never sampled, and duplicate rows are
    sampled separately.
    """
    mixed_df = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), assign_cyclic_weights(docs)
    ).texts()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences, one row per piece with its token ids.

    Every row is packed, with null text treated as empty. ``doc_no`` distinguishes duplicate ids.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``labels``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
