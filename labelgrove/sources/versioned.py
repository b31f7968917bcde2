"""Versioned Parquet tables that a job can update safely, without a table format or a catalog.

Each update is written to a new ``version=N`` directory and is committed once Spark writes its success marker. A job
that fails midway therefore leaves the table unchanged, and retrying a version overwrites the earlier attempt.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelgrove.plans.lineage import local_table
from labelgrove.sources import folders

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_PREFIX = "version="
_VERSIONS_PER_COMPACTION = 8


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._written_here: set[int] = set()

    def version(self, as_of: int | None = None) -> int:
        """Return the latest committed version, at or before ``as_of`` if given, or -1 if there is none."""
        candidates = (
            version
            for version in reversed(self._begun())
            if as_of is None or version <= as_of
        )
        return next(filter(self._is_complete, candidates), -1)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _begun(self) -> list[int]:
        names = folders.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _is_complete(self, version: int) -> bool:
        return _SUCCESS_MARKER in folders.list_names(self.spark, self._folder(version))

    def _read(self, versions: Iterable[int]) -> DataFrame:
        paths = [self._folder(version) for version in versions if version >= 0]
        if not paths:
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, version: int) -> None:
        writer = df.to(self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(version), mode="overwrite")
        self._written_here.add(version)

    def _drop_own_versions_but(self, retained_versions: set[int]) -> None:
        for stale_version in self._written_here - retained_versions:
            folders.remove(self.spark, self._folder(stale_version))
        self._written_here &= retained_versions


class AppendTable(_VersionedTable):
    """An append-only table in which each version adds rows."""

    def read(self) -> DataFrame:
        return self._read(filter(self._is_complete, self._begun()))

    def commit(self, df: DataFrame, version: int) -> None:
        self._write(df, version)


class SnapshotTable(_VersionedTable):
    """A small table in which each version is a full snapshot."""

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._read([self.version(as_of)])

    def commit(self, df: DataFrame, version: int) -> None:
        """Write a new snapshot, retaining the previous one for in-flight queries and retries of this commit."""
        self._write(df, version)
        self._drop_own_versions_but({version, self.version(version - 1)})


class ChangeTable(_VersionedTable):
    """A large table stored as a changelog, with consecutive versions from 0; ``combine`` merges changes into rows.

    Every 8th version compacts the previous 7, every 64th the previous 63, and so on. Both the rewrites per row and
    the directories opened per read therefore grow only logarithmically with the number of versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self.combine = combine

    def read(self, as_of: int | None = None) -> DataFrame:
        return self.combine(self.changes(as_of))

    def changes(self, as_of: int | None = None) -> DataFrame:
        """Return the changes as stored, so that callers can filter by key before merging them."""
        return self._read(
            _required_versions(self.version() if as_of is None else as_of)
        )

    def commit(self, changes_df: DataFrame, version: int) -> None:
        prior_versions = _required_versions(version - 1)
        self._write(
            self.combine(
                self._read(prior_versions - _required_versions(version)).union(
                    changes_df.to(self.schema)
                )
            ),
            version,
        )
        self._drop_own_versions_but({version, *prior_versions})


def _required_versions(version: int) -> set[int]:
    """Return the ``ChangeTable`` versions that together hold all changes up to and including ``version``."""
    span = 1
    while 0 <= version and (version + 1) % (span * _VERSIONS_PER_COMPACTION) == 0:
        span *= _VERSIONS_PER_COMPACTION
    return {version, *_required_versions(version - span)} if 0 <= version else set()
