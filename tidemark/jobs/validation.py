"""Validate stored messages, quarantine invalid ones and redrive those that can be repaired."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import codec
from tidemark.operators.codec import SENSOR_PAYLOAD, Payload
from tidemark.operators.skew import lookup_join
from tidemark.sources.files import Location
from tidemark.sources.topics import Sink
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import cached, materialize


def validate(
    messages_df: DataFrame,
    readings: VersionedTable,
    quarantine: KeyedTable,
    payload: Payload = SENSOR_PAYLOAD,
    label: str | None = None,
) -> None:
    """Append valid messages as typed rows; quarantine the rest with raw bytes and a reason."""
    with cached(
        codec.clear_valid_raw_bytes(codec.parse(messages_df, payload))
    ) as parsed_df:
        readings.append(codec.select_valid(parsed_df, payload), label)
        quarantine.upsert(codec.select_rejected(parsed_df), label)


def redrive(
    quarantine: KeyedTable, sink: Sink, payload: Payload = SENSOR_PAYLOAD
) -> DataFrame:
    """Publish the quarantined messages that can be repaired and remove them from the quarantine.

    Messages are published before they are removed, so a failure in between loses no data. The
    next call retries that attempt with the same label, which a folder sink uses as an idempotency
    key, and defers newer rejects to the following call. This holds unless the quarantine was
    compacted in between. Returns the repaired messages as typed rows with their original positions.
    """
    folders = _claim_redrive_folders(quarantine.versions)
    rejected_df = quarantine.versions.read(folders).distinct()
    repair_results_df = materialize(codec.repair(rejected_df, payload), "repairs")
    repaired_df = codec.select_valid(repair_results_df, payload)
    messages_df = codec.encode(
        sink.arrange(repaired_df, payload.feed), payload.with_exact_times()
    )
    attempt_id = sha256(
        "\n".join([quarantine.versions.path, *folders]).encode()
    ).hexdigest()
    sink.publish(messages_df, f"redrive-{attempt_id[:32]}")
    quarantine.versions.replace(
        codec.select_rejected(repair_results_df), folders=folders
    )
    return repaired_df


def _claim_redrive_folders(quarantine: VersionedTable) -> list[str]:
    """Return the folders claimed by an unfinished redrive, or else claim and return all folders.

    The claim is recorded in a marker file in the first folder.
    """
    folders = quarantine.folders()
    if not folders:
        return []
    marker_file = Location(quarantine.spark, quarantine.path) / f"{folders[0]}/_redrive"
    claimed_folders = marker_file.read_text().split() if marker_file.exists() else []
    if claimed_folders and set(claimed_folders) <= set(folders):
        return claimed_folders
    marker_file.update_text("\n".join(folders))
    return folders


def with_is_new(
    repaired_df: DataFrame, existing_df: DataFrame, payload: Payload
) -> DataFrame:
    """Add ``is_new``, true if no row in ``existing_df`` has the same sender and event time."""
    join_keys = payload.feed.identity
    matched_df = lookup_join(
        existing_df, repaired_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    matched_keys_df = (
        matched_df.select(join_keys).distinct().withColumn("is_new", F.lit(False))
    )
    return lookup_join(repaired_df, matched_keys_df, join_keys, "left").fillna(
        True, "is_new"
    )
