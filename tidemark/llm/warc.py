"""Write WARC archives with deduplicated payloads, and restore full records from them.

Records follow ``WARC_RECORD_SCHEMA``. Only their headers are grouped by payload digest, with partial
aggregation in every task, so a payload that dominates a crawl does not cause skew.
"""

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.frames import join_with_auto_broadcast
from tidemark.llm.warc_format import format_record, parse_records
from tidemark.llm.workers import CHUNK_BYTES, ship_library
from tidemark.operators.skew import first_row_per_group, lookup_join
from tidemark.sources.files import Location, escape_glob

HEADER_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)
WARC_RECORD_SCHEMA = pa.schema(
    [*HEADER_SCHEMA, ("http_head", pa.binary()), ("payload", pa.binary())]
)

_COMPRESSION_LEVEL = 4
_RECORDS_PER_BATCH = 256
_MAX_CONCURRENT_RENAMES = 16
_COMMITTED_FILES_GLOB = "part-*.txt"


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record for every row of ``pages`` (page_id, url, html), keeping duplicates.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Ids and URLs may be null,
    and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        F.lit("response").alias("record_type"),
        F.lit(None).cast("string").alias("record_id"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_deduplicated(
    records: DataFrame,
    path: str,
    *,
    min_bytes: int = 1000,
    records_per_file: int = 5000,
) -> None:
    """Write records to a new directory of ``.warc.gz`` files, with one gzip member per record.

    Among responses that share a payload of at least ``min_bytes``, the one with the largest page id
    stays a response and the others become revisits of it. Null ids sort lowest. Ties are broken by
    latest date, then largest URL; rows that tie on all three are written identically. Revisits in
    the input refer to that same response, or to none if no record has their payload. All records
    get new ids, lengths and block digests. Empty input produces a directory with no archives.

    Files are committed by Spark's own writer, so task retries do not create duplicates. They are
    renamed afterwards; if the job stops before that, ``read_archives`` still finds them.
    """
    spark = records.sparkSession
    ship_library(spark.sparkContext)
    records = records.select(WARC_RECORD_SCHEMA.names).withColumn(
        "record_id", _record_id()
    )
    capture = F.struct("page_id", "date", "url", "record_id")
    is_response = F.col("record_type") == "response"
    originals = (
        records.groupBy("payload_digest")
        .agg(
            F.max(F.when(is_response, capture)).alias("original"),
            F.count("*").alias("records"),
        )
        .where("records > 1 AND original IS NOT NULL")
        .drop("records")
    )
    is_duplicate = (F.col("payload_bytes") >= min_bytes) & (
        capture != F.col("original")
    )
    marked = join_with_auto_broadcast(
        records, originals, ["payload_digest"], "left"
    ).withColumn(
        "record_type", F.when(is_duplicate, "revisit").otherwise(F.col("record_type"))
    )
    members = marked.mapInArrow(_compress_records, "member binary")
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    _rename_archives(Location(spark, path))


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits from a directory's ``.warc`` and ``.warc.gz`` files.

    Rows follow ``WARC_RECORD_SCHEMA``. If ``payloads`` is false, tasks emit only the
    ``HEADER_SCHEMA`` columns. A response's digest and size are computed from the bytes read. Each
    task loads one compressed file at a time, of at most 2 GB. A corrupt file fails the job with an
    error that names the file.
    """
    ship_library(spark.sparkContext)
    schema = WARC_RECORD_SCHEMA if payloads else HEADER_SCHEMA

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _read_record_batches(content.as_py(), schema)
                except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(f"{file_path} is damaged: {error}") from error

    file_glob = f"{{*.warc,*.warc.gz,{_COMMITTED_FILES_GLOB}}}"
    files = spark.read.load(escape_glob(path), "binaryFile", pathGlobFilter=file_glob)
    return files.select("path", "content").mapInArrow(parse, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``refers_to`` page id, size and any payload column from its response.

    Revisits are matched to responses on payload digest, taking the largest page id if several
    match. An unmatched revisit has a null size. Responses have a null ``refers_to``.
    ``records`` is read three times, so persist it first if it comes straight from archives.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'").drop("refers_to")
    originals = first_row_per_group(
        responses.select(
            "payload_digest", F.col("page_id").alias("refers_to"), *payload_cols
        ),
        ["payload_digest"],
        [F.desc("refers_to")],
    )
    revisits = records.where("record_type = 'revisit'").drop("refers_to", *payload_cols)
    resolved = lookup_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _rename_archives(output_dir: Location) -> None:
    """Rename committed files to ``.warc.gz``, in parallel because a large crawl has millions."""

    def rename(name: str) -> None:
        (output_dir / name).rename(f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPool(_MAX_CONCURRENT_RENAMES) as pool:
        pool.map(rename, output_dir.glob(_COMMITTED_FILES_GLOB))


def _record_id() -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a join on ids."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "date", "payload_digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record, omitting the final zero byte that the text writer adds as a line separator.

    A gzip member ends with the most significant byte of its uncompressed length. If that byte is
    nonzero, an empty member is appended.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, _RECORDS_PER_BATCH):
            members = []
            for record in batch.slice(start, _RECORDS_PER_BATCH).to_pylist():
                member = gzip.compress(
                    format_record(record), _COMPRESSION_LEVEL, mtime=0
                )
                if member[-1]:
                    member += gzip.compress(b"", mtime=0)
                members.append(member[:-1])
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _read_record_batches(archive: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for record in parse_records(archive):
        records.append(record)
        batch_bytes += record["payload_bytes"] or 0
        if batch_bytes >= CHUNK_BYTES or len(records) >= _RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
