"""Atomic commits on plain Parquet: write a new data folder, then publish a manifest listing the active folders.

Readers use the latest manifest, so partial writes are never visible, and older manifests allow time
travel. A table supports one writer at a time. Data is never deleted; ``expired_folders`` lists what a
retention job can safely remove.
"""

import json
import logging
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, regexp_extract
from pyspark.sql.types import StructType

from lakeworks.functions.dates import utc_now
from lakeworks.operators.changes import CHANGED_COLUMN
from lakeworks.sources.storage import (
    exists,
    list_folder_entries,
    make_directory,
    publish_file,
    read_text,
    create_scratch_folder,
    get_compression_codec,
    generate_unique_name,
)

log = logging.getLogger(__name__)

# Flag column for settled rows, which will never change again and are written to a separate partition.
SETTLED = "is_settled"
_HISTORY_SCHEMA = "table_version long, operation string, row_count long, rows_affected long, written_at timestamp_ntz"


class VersionNotFoundError(LookupError):
    """Raised when the table or the requested version does not exist."""


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. ``folders`` maps each data folder to its row count.

    ``batch_id`` identifies the last committed input batch, which lets a restarted job detect a replay.
    """

    table_version: int = -1
    operation: str = ""
    row_count: int = 0
    rows_affected: int = 0
    written_at: str = ""
    schema_json: str = ""
    folders: dict[str, int] = field(default_factory=dict)
    batch_id: str | None = None

    @property
    def schema(self) -> StructType:
        """The table schema at this version."""
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def unsettled_folders(self) -> list[str]:
        """The folders that may contain mutable rows."""
        return [
            folder for folder in self.folders if not folder.endswith(f"/{SETTLED}=true")
        ]


def get_folder_name(file_path: Column | str) -> Column:
    """Extract the data folder name from the path of a data file."""
    return regexp_extract(file_path, ".*/data/(.+)/[^/]+$", 1)


class VersionedTable:
    """A Parquet table at ``path`` that commits every change as a new, numbered version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._newest_seen = Version()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create a table in the cluster's shared scratch space."""
        return cls(spark, create_scratch_folder(spark, label))

    def latest(self) -> Version | None:
        """Return the latest version, or None if the table has no commits."""
        # Streaming jobs create many versions, so list the manifests once and then only probe for newer ones.
        version_number = self._newest_seen.table_version
        if version_number < 0 and (
            manifest_names := list_folder_entries(self.spark, f"{self.path}/versions")
        ):
            version_number = int(manifest_names[-1].removesuffix(".json"))
        while exists(self.spark, self._pointer(version_number + 1)):
            version_number += 1
        if version_number > self._newest_seen.table_version:
            self._newest_seen = self.version(version_number)
        return self._newest_seen if version_number >= 0 else None

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version (default: latest). Raise ``VersionNotFoundError`` if it does not exist."""
        if version_number is None:
            if latest := self.latest():
                return latest
            raise VersionNotFoundError(f"Nothing is stored at {self.path}")
        if not exists(self.spark, self._pointer(version_number)):
            raise VersionNotFoundError(f"{self.path} has no version {version_number}")
        return Version(
            **json.loads(read_text(self.spark, self._pointer(version_number)))
        )

    def has_taken(self, batch_id: str | None) -> bool:
        """Return whether ``batch_id`` is the last committed batch, so applying it again would be a replay."""
        return (
            batch_id is not None and (self.latest() or Version()).batch_id == batch_id
        )

    def history(self) -> DataFrame:
        """Return one row per version with its operation, row count, affected row count and commit time."""
        return (
            self.spark.read.schema(_HISTORY_SCHEMA)
            .json(f"{self.path}/versions")
            .orderBy("table_version")
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the given version (default: latest). Later commits do not affect the result."""
        version = self.version(version_number)
        return self.spark.read.schema(version.schema).parquet(
            *self.paths(version.folders)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders of the latest version, or return an empty DataFrame if none are given."""
        if not folders:
            return self.read().limit(0)
        return self.spark.read.schema(self.version().schema).parquet(
            *self.paths(folders)
        )

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the latest version or, if there is none, return an empty DataFrame with ``template_df``'s schema."""
        return self.read() if self.latest() else template_df.limit(0)

    def paths(self, folders: Iterable[str]) -> list[str]:
        """Return the full paths of the given data folders."""
        return [f"{self.path}/data/{folder}" for folder in folders]

    def overwrite(
        self, rows: DataFrame, operation: str = "WRITE", batch_id: str | None = None
    ) -> Version:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        return self.rewrite(
            (self.latest() or Version()).folders, rows, operation, batch_id
        )

    def rewrite(
        self,
        folders: Collection[str],
        rows: DataFrame,
        operation: str,
        batch_id: str | None = None,
    ) -> Version:
        """Replace the data in ``folders`` with ``rows``, leaving other folders unchanged.

        ``rows_affected`` counts removed rows for a DELETE; otherwise, rows flagged in ``CHANGED_COLUMN``,
        or all written rows if that column is absent.
        """
        previous = self.latest() or Version()
        staged = self._write(rows)
        retained = {
            folder: count
            for folder, count in previous.folders.items()
            if count and folder not in folders
        }
        pending = replace(
            staged,
            folders=retained | staged.folders,
            row_count=sum(retained.values()) + staged.row_count,
        )
        if operation == "DELETE":
            pending = replace(
                pending, rows_affected=previous.row_count - pending.row_count
            )
        if retained:
            pending = replace(pending, schema_json=previous.schema_json)
        return self._publish(previous, pending, operation, batch_id)

    def append(self, rows: DataFrame, batch_id: str | None = None) -> Version:
        """Append ``rows`` without rewriting existing data. A replay of the last ``batch_id`` is a no-op.

        Columns are matched by name, and missing columns are filled with nulls.
        """
        previous = self.latest()
        if self.has_taken(batch_id):
            return previous
        if previous and (
            unknown_columns := sorted(set(rows.columns) - set(previous.schema.names))
        ):
            raise ValueError(
                f"{self.path} lacks the columns {unknown_columns}; add them first"
            )
        return self.rewrite(
            [], rows.to(previous.schema) if previous else rows, "APPEND", batch_id
        )

    def add_columns(self, columns: StructType | str) -> Version:
        """Add nullable columns without rewriting data files. The new columns are null for existing rows."""
        previous = self.version()
        added = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        conflicts = sorted(
            {name.lower() for name in previous.schema.names}
            & {name.lower() for name in added.names}
        )
        if conflicts:
            raise ValueError(f"{self.path} already has the columns {conflicts}")
        schema = StructType(previous.schema.fields + added.fields).toNullable()
        return self._publish(
            previous,
            replace(previous, schema_json=schema.json(), rows_affected=0),
            "ADD COLUMNS",
        )

    def expired_folders(self, keep_versions: int = 1) -> list[str]:
        """Return folder paths unreferenced by the last ``keep_versions`` versions. Do not call during a write."""
        latest = self.version().table_version
        retained = [
            self.version(number)
            for number in range(max(latest - max(keep_versions, 1) + 1, 0), latest + 1)
        ]
        in_use = {folder for version in retained for folder in version.folders}
        parents = {folder.partition("/")[0] for folder in in_use if "/" in folder}
        partitions = {
            partition
            for parent in parents
            for partition in _get_split_folder_names(parent)
        }
        return self.paths(
            sorted(
                (
                    set(list_folder_entries(self.spark, f"{self.path}/data")) - parents
                    | partitions
                )
                - in_use
            )
        )

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _write(self, rows: DataFrame) -> Version:
        """Write ``rows`` to a new folder, counting them in the same pass, and return an uncommitted version."""
        name = generate_unique_name("rows")
        observation = Observation()
        flag_columns = [
            column for column in (CHANGED_COLUMN, SETTLED) if column in rows.columns
        ]
        flag_counts = (count_if(column).alias(column) for column in flag_columns)
        observed_df = rows.observe(observation, F.count("*").alias("all"), *flag_counts)
        writer = observed_df.drop(CHANGED_COLUMN).write.option(
            "compression", get_compression_codec(self.spark)
        )
        writer.parquet(
            *self.paths([name]),
            partitionBy=SETTLED if SETTLED in flag_columns else None,
        )
        counts = observation.get
        folders = {name: counts["all"]}
        if SETTLED in flag_columns:
            folders = dict(
                zip(
                    _get_split_folder_names(name),
                    (counts[SETTLED], counts["all"] - counts[SETTLED]),
                )
            )
            for path in self.paths(folders):
                make_directory(self.spark, path)
        return Version(
            row_count=counts["all"],
            rows_affected=counts.get(CHANGED_COLUMN, counts["all"]),
            schema_json=rows.drop(CHANGED_COLUMN, SETTLED).schema.toNullable().json(),
            folders=folders,
        )

    def _publish(
        self,
        previous: Version,
        pending: Version,
        operation: str,
        batch_id: str | None = None,
    ) -> Version:
        version = replace(
            pending,
            table_version=previous.table_version + 1,
            operation=operation,
            written_at=max(
                utc_now().isoformat(timespec="microseconds"), previous.written_at
            ),
            batch_id=batch_id or previous.batch_id,
        )
        publish_file(
            self.spark,
            self._pointer(version.table_version),
            json.dumps(asdict(version)),
        )
        self._newest_seen = version
        log.info(
            "%s on %s affected %d rows and left %d",
            operation,
            self.path,
            pending.rows_affected,
            pending.row_count,
        )
        return version


def _get_split_folder_names(name: str) -> tuple[str, str]:
    """Return the settled and unsettled partition folder names for a single write."""
    return f"{name}/{SETTLED}=true", f"{name}/{SETTLED}=false"
