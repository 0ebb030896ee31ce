"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a job that fails
midway leaves nothing to read, and a job cannot read the table it overwrites. Here every write goes to
a new folder and then adds a small commit file that lists the active folders::

    table/write_id=w-3f.../part-*.parquet
    table/_commits/0000000002.json

Readers use the latest commit. A writer deletes its own folders once no retained commit references them,
so a long-running stream does not accumulate stale data. Folders from earlier runs are never deleted;
`StoredTable.unused_folders` lists them for a retention job. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook.storage.files import Location, OwnFolder

RETAINED_COMMITS_SETTING = "spark.beatbook.keptCommits"
DEFAULT_RETAINED_COMMITS = 10

_WRITE_ID = "write_id"


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``note`` holds arbitrary writer metadata stored with the commit."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)


class StoredTable:
    """A folder-backed table that supports full overwrites, partition overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._commits = self.location.child("_commits")
        self._newest_seen = Commit()
        # Folders written by this instance, and the last commit that referenced each.
        self._own: dict[str, OwnFolder] = {}
        self._last_listed: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit_file(1).exists()

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 before the first write."""
        # Commit numbers are contiguous, so exponential search finds the latest in a few probes, even in a long log.
        version, step = self._newest_seen.number, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._newest_seen.number:
            self._newest_seen = self.commit_numbered(version)
        return self._newest_seen

    def commit_numbered(self, version: int) -> Commit:
        """Load a commit by number. Numbering starts at 1."""
        return Commit(**json.loads(self._commit_file(version).read_text()))

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid across later writes while its commit is retained."""
        head = self.head()
        return self.read_folders(head, head.folders)

    def create(self, schema: StructType, **metadata) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(Commit(), schema, [], **metadata)

    def replace(self, df: DataFrame, **metadata) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(self.head(), df.schema, [self.write_folder(df)], **metadata)

    def replace_partitions(
        self, df: DataFrame, partition_col: str, to_replace: Sequence[str] | None = None
    ) -> None:
        """Write ``df`` partitioned by ``partition_col``.

        Replaces the partition folders named in ``to_replace``, or all partitions if it is None.
        Files in other partitions are left untouched.
        """
        head, write_id = self.head(), _new_write_id()
        writer = df.withColumn(_WRITE_ID, F.lit(write_id)).write.mode("append")
        writer.partitionBy(partition_col, _WRITE_ID).parquet(self.location.path)
        written = [
            folder for folder in self._data_folders() if folder.endswith(write_id)
        ]
        retained = (
            []
            if to_replace is None
            else [f for f in head.folders if f.split("/")[0] not in to_replace]
        )
        self.commit(head, df.schema, retained + written)

    def unused_folders(self) -> list[str]:
        """List paths orphaned by replaced or incomplete writes. Safe to delete once no job is using the table."""
        active = set(self.head().folders)
        return [
            f"{self.location.path}/{folder}"
            for folder in self._data_folders()
            if folder not in active
        ]

    def write_folder(self, df: DataFrame) -> str:
        """Write ``df`` to a new data folder and return its name. It is invisible to readers until committed."""
        folder = self._new_folder()
        df.write.parquet(folder.path)
        return folder.name

    def write_folders(self, df: DataFrame, partition_col: str) -> list[str]:
        """Like `write_folder`, but partition by ``partition_col`` and return the partition subfolders."""
        parent = self._new_folder()
        df.write.partitionBy(partition_col).parquet(parent.path)
        subfolders = {
            f"{parent.name}/{name}": parent.child(name)
            for name in parent.names()
            if "=" in name
        }
        self._own |= subfolders
        return list(subfolders)

    def read_folders(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders using the schema of ``commit``."""
        if not commit.number:
            raise FileNotFoundError(
                f"no table has been written at {self.location.path}"
            )
        schema = StructType.fromJson(commit.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        quoted_columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
        return reader.parquet(
            *(f"{self.location.path}/{folder}" for folder in folders)
        ).select(quoted_columns)

    def commit(
        self, after: Commit, schema: StructType, folders: Sequence[str], **metadata
    ) -> None:
        """Commit ``folders`` as the current snapshot. Fails if another writer has committed since ``after``."""
        commit = Commit(after.number + 1, schema.jsonValue(), list(folders), metadata)
        self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))
        self._expire(commit)

    def _new_folder(self) -> OwnFolder:
        folder = OwnFolder.within(self.spark, self.location.path, f"{_WRITE_ID}=w")
        self._own[folder.name] = folder
        return folder

    def _expire(self, head: Commit) -> None:
        """Delete folders written by this instance that no retained commit references."""
        retained_commits = int(
            self.spark.conf.get(RETAINED_COMMITS_SETTING, str(DEFAULT_RETAINED_COMMITS))
        )
        referenced = {
            name
            for folder in head.folders
            for name in (folder, folder.partition("/")[0])
        }
        for name in list(self._own):
            if name in referenced:
                self._last_listed[name] = head.number
            elif (
                self._last_listed.setdefault(name, head.number)
                <= head.number - retained_commits
            ):
                self._own.pop(name).remove()
                del self._last_listed[name]

    def _commit_file(self, version: int) -> Location:
        return self._commits.child(f"{version:010d}.json")

    def _data_folders(self) -> list[str]:
        folders = []
        for name in self.location.names():
            if "=" in name:
                subfolders = [
                    f"{name}/{child}"
                    for child in self.location.child(name).names()
                    if "=" in child
                ]
                folders.extend(subfolders or [name])
        return folders


def partition_folder(partition_col: str, value: int | None) -> str:
    """Return the Hive-style partition folder name. Empty strings and nulls share the default partition."""
    return f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _new_write_id() -> str:
    return f"w{uuid.uuid4().hex}"
