"""Versioned Parquet tables with atomic, idempotent writes."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.files import Location, ManagedFolder, escape_glob
from tidemark.sources.labels import LabelSet

_VERSION_PREFIX = "table_version="
_VERSION_METADATA_FILE = "_version.json"
_HEAD_FILE = "_head.json"
_UNLABELLED_PREFIX = "unlabelled_"
_MOST_MERGED_FOLDERS = 8


class VersionedTable:
    """A Parquet table that stores each write in a new numbered version directory.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so failed writes have no
    effect. A write may have a label, such as a batch ID, and is skipped if that label was ever
    committed. Replacing rows only marks the older directories as superseded. ``sweep`` deletes
    those written by this instance; the table's owner must clean up those from earlier runs.

    A small head file tracks the latest writes so that appends avoid a directory listing. It is
    only a cache: if it is missing or truncated, its contents are rebuilt from the directories.

    Only one writer may replace rows at a time. Appending during a replace is safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._root = Location(spark, path)
        self.path = self._root.path
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(self._versions())

    def has(self, label: str) -> bool:
        return label in self._progress()[0]

    def next_number(self) -> int:
        return self._head()["next_number"]

    def folders(self) -> list[str]:
        """Return the active data directories, oldest first, relative to the table path."""
        return self._listing()[0]

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value to its directories, sorted lexicographically by value."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders():
            folders_by_partition[folder.rpartition("=")[2]].append(folder)
        return dict(sorted(folders_by_partition.items()))

    @staticmethod
    def is_merged(folders: Sequence[str]) -> bool:
        """Return whether a partition is compacted, with no appends since its last replace."""
        return len(folders) == 1 and ".replace." in folders[0]

    def superseded(self) -> list[str]:
        """Return the relative paths of superseded data directories, which may be deleted."""
        return self._listing()[1]

    def without_obsolete(self, df: DataFrame) -> DataFrame:
        """Filter rows in superseded and abandoned directories out of a scan of all table files.

        The latest append is kept even if uncommitted, since it may still be in progress.
        """
        all_versions = self._root.glob(f"{_VERSION_PREFIX}*")
        last_append = [version for version in all_versions if ".append." in version][
            -1:
        ]
        abandoned = set(all_versions) - {*self._versions(), *last_append}
        obsolete = ", ".join(
            f"'{folder}'" for folder in [*abandoned, *self.superseded()]
        )
        if not obsolete:
            return df
        folder_expr = (
            f"regexp_extract(_metadata.file_path, '.*/({_VERSION_PREFIX}.*)/')"
        )
        version_expr = f"substring_index({folder_expr}, '/', 1)"
        return df.filter(
            f"{folder_expr} NOT IN ({obsolete}) AND {version_expr} NOT IN ({obsolete})"
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only ``folders``, using the latest committed schema."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(self._note(versions[-1])["schema"])
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows added by the write with the given label."""
        return self.read(
            [f for f in self.folders() if f.split("/")[0].endswith(f".{label}")]
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        if label is None or not self.has(label):
            self._write(rows, "append", label, [])

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        folders: Sequence[str] | None = None,
    ) -> None:
        """Replace the given directories, or the whole table, with ``rows``.

        Superseded data is retained until the next replace so that in-flight reads can finish.
        """
        if label is None or not self.has(label):
            self.sweep()
            active, superseded = self._listing()
            replaced = active if folders is None else folders
            self._write(rows, "replace", label, [*superseded, *replaced])

    def merge(
        self,
        changes: DataFrame,
        label: str | None,
        combine_fn: Callable[[DataFrame], DataFrame],
        pre_append_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``combine_fn(changes)``, compacting the smallest directories if too many exist.

        A large directory is rewritten only once the smaller ones total half its size, so write
        cost scales with the changes rather than the table. ``pre_append_fn`` is an optional,
        cheaper transform used instead of ``combine_fn`` when no compaction is needed.
        """
        folders = self.folders()
        if len(folders) < _MOST_MERGED_FOLDERS:
            self.append((pre_append_fn or combine_fn)(changes), label)
            return
        folders_to_compact, total_size = [], 0
        for size, folder in sorted(((self._root / f).size(), f) for f in folders):
            if len(folders_to_compact) > 1 and size > 2 * total_size:
                break
            folders_to_compact.append(folder)
            total_size += size
        merged = self.read(folders_to_compact).unionByName(
            changes, allowMissingColumns=True
        )
        self.replace(combine_fn(merged), label, folders_to_compact)

    def sweep(self) -> None:
        """Delete the superseded directories written by this instance."""
        if not self._written:
            return
        active, superseded = self._listing()
        active_versions = {folder.split("/")[0] for folder in active}
        for folder in superseded:
            version, _, partition = folder.partition("/")
            if version in self._written and version in active_versions:
                self._written[version].remove(partition)
            elif version in self._written:
                self._written.pop(version).remove()

    def _write(
        self, rows: DataFrame, mode: str, label: str | None, superseded: list[str]
    ) -> None:
        label = label or f"{_UNLABELLED_PREFIX}{uuid4().hex}"
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        labels, pending, number = self._progress()
        version = f"{_VERSION_PREFIX}{number:010}.{mode}.{label}"
        head = {
            "next_number": number + 1,
            "labels": labels.ranges,
            "pending": [*pending, version],
        }
        (self._root / _HEAD_FILE).update_text(json.dumps(head))
        folder = self._written[version] = ManagedFolder(
            self.spark, f"{self.path}/{version}"
        )
        metadata = dict(
            schema=rows.schema.jsonValue(), superseded=superseded, labels=labels.ranges
        )
        (folder / _VERSION_METADATA_FILE).write_text(json.dumps(metadata))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder.path, mode="append", partitionBy=self.partition_by)

    def _head(self) -> dict:
        """Return the next version number, known committed labels and possibly committed writes."""
        head_file = self._root / _HEAD_FILE
        if head_file.exists():
            with suppress(ValueError, Py4JJavaError):
                return json.loads(head_file.read_text())
        all_versions = self._root.glob(f"{_VERSION_PREFIX}*")
        committed = self._versions()
        labels = LabelSet(
            self._note(committed[-1]).get("labels", {}) if committed else {}
        )
        for label in filter(None, map(_get_label, committed)):
            labels.add(label)
        last_number = (
            int(all_versions[-1].removeprefix(_VERSION_PREFIX).split(".")[0])
            if all_versions
            else -1
        )
        pending = sorted(set(all_versions) - set(committed))
        return {
            "next_number": last_number + 1,
            "labels": labels.ranges,
            "pending": pending,
        }

    def _progress(self) -> tuple[LabelSet, list[str], int]:
        """Return committed labels, versions with uncommitted labels and the next version number."""
        head = self._head()
        labels = LabelSet(head["labels"])
        pending = list(filter(_get_label, head["pending"]))
        for version in pending:
            if (self._root / f"{version}/_SUCCESS").exists():
                labels.add(_get_label(version))
        return (
            labels,
            [v for v in pending if _get_label(v) not in labels],
            head["next_number"],
        )

    def _versions(self) -> list[str]:
        return [
            path.split("/")[0]
            for path in self._root.glob(f"{_VERSION_PREFIX}*/_SUCCESS")
        ]

    def _note(self, version: str) -> dict:
        return json.loads(
            (self._root / f"{version}/{_VERSION_METADATA_FILE}").read_text()
        )

    def _listing(self) -> tuple[list[str], list[str]]:
        """Return the active and the superseded data directories."""
        folders = versions = self._versions()
        if self.partition_by:
            committed = set(versions)
            partition_folders = self._root.glob(
                f"{_VERSION_PREFIX}*/{self.partition_by}=*"
            )
            folders = [
                folder
                for folder in partition_folders
                if folder.split("/")[0] in committed
            ]
        replacements = [version for version in versions if ".replace." in version]
        superseded = (
            set(self._note(replacements[-1])["superseded"]) if replacements else set()
        )
        return [f for f in folders if f not in superseded], [
            f for f in folders if f in superseded
        ]


def _get_label(version: str) -> str | None:
    label = version.rpartition(".")[2]
    return None if label.startswith(_UNLABELLED_PREFIX) else label


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts without a full rewrite.

    ``combine_fn`` reduces rows to one per key. It must be associative, like a max or sum: applying
    it to its own output plus new rows must give the same result as applying it to all the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.versions = VersionedTable(spark, path)
        self._combine = combine_fn

    def upsert(
        self, rows: DataFrame, label: str | None = None, *, combined: bool = False
    ) -> None:
        """Upsert rows. Set ``combined`` to avoid a shuffle if there is already one row per key."""
        self.versions.merge(
            rows, label, self._combine, (lambda df: df) if combined else None
        )

    def read(self) -> DataFrame:
        folders = self.versions.folders()
        rows = self.versions.read(folders)
        return rows if len(folders) == 1 else self._combine(rows)
