"""A merge-on-read Parquet table that supports upserts and deletes by appending new versions."""

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.settings import MAX_LIVE_VERSIONS
from clickloom.sources.tables import read_parquet_paths
from clickloom.storage import folders

_VERSION_PATH_PATTERN = r"/([0-9]+)/[a-z]+/[^/]+\z"

# Broadcast up to roughly this many changed keys on read to avoid shuffling the stored rows.
_MAX_BROADCAST_KEYS = 100_000


class _Version(NamedTuple):
    number: int
    n_rows: int
    n_keys: int
    n_deleted: int


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: the ``live`` versions, the committed ``labels``, and the version of each table in ``extras``.

    Labels are idempotency keys. Numeric suffixes must increase per prefix, since only the high-water mark is stored.
    """

    number: int = 0
    live: Sequence[_Version] = ()
    labels: Mapping[str, int] = field(default_factory=dict)
    extras: Mapping[str, int] = field(default_factory=dict)

    def has_seen(self, label: str) -> bool:
        prefix, sequence_number = _split_label(label)
        return self.labels.get(prefix, -1) >= sequence_number


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which the latest version that contains a key supersedes all earlier rows for that key.

    Write cost scales with the size of the change, not the size of the table. Each commit is a single atomic folder
    rename, so a failed write leaves the table unchanged. Concurrent writers are not supported.

    Small versions are compacted automatically, so a read scans at most ``spark.clickloom.liveVersions`` versions. The
    table owner is responsible for expiring superseded versions once no reader needs them.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._combine(self._manifest().live)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        extras: Mapping[str, DataFrame] | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Delete the existing rows for every key in ``df`` or ``deleted``, and insert ``df``.

        A write whose ``label`` was already committed is skipped, which makes micro-batch replays idempotent.
        ``extras`` are side tables committed atomically with the rows.
        """
        manifest = self._manifest()
        if label is not None:
            if manifest.has_seen(label):
                return
            manifest = replace(
                manifest, labels={**manifest.labels, **dict([_split_label(label)])}
            )
        manifest = self._commit(manifest, len(manifest.live), df, deleted, extras or {})
        max_versions = MAX_LIVE_VERSIONS.of(self.spark)
        if len(manifest.live) > max_versions:
            self._merge(manifest, _count_versions_to_skip(manifest.live, max_versions))

    def delete(self, keys: DataFrame, label: str | None = None) -> None:
        """Delete all rows with the given keys."""
        self.upsert(self._scan([], "rows"), label, deleted=keys)

    def extra(self, name: str, schema: str) -> DataFrame:
        """Return the latest version of side table ``name``, or an empty DataFrame if it was never written."""
        version_id = self._manifest().extras.get(name)
        return read_parquet_paths(
            self.spark,
            schema,
            [f"{self._folder(version_id)}/extras/{name}"] if version_id else [],
        )

    def compact(self) -> None:
        """Compact all live versions into a single version sorted by key."""
        manifest = self._manifest()
        if len(manifest.live) > 1:
            self._merge(manifest, 0)

    def _combine(self, versions: Sequence[_Version]) -> DataFrame:
        if len(versions) < 2:
            return self._scan(versions, "rows")
        delta_versions = versions[1:]
        tombstone_versions = [version for version in versions[1:] if version.n_deleted]
        changes = self._numbered(delta_versions, "rows")
        if tombstone_versions:
            changes = changes.unionByName(self._numbered(tombstone_versions, "deleted"))
        latest_df = (
            changes.groupBy(*self.key)
            .agg(F.max("_version").alias("_newest"))
            .alias("newest")
        )
        if (
            sum(version.n_keys + version.n_deleted for version in delta_versions)
            <= _MAX_BROADCAST_KEYS
        ):
            latest_df = F.broadcast(latest_df)
        key_conditions = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"newest.{name}"))
            for name in self.key
        ]
        df = self._numbered(versions, "rows").alias("stored")
        return df.join(
            latest_df,
            [*key_conditions, F.col("_version") < F.col("_newest")],
            "left_anti",
        ).drop("_version")

    def _merge(self, manifest: _Manifest, n_retained: int) -> None:
        """Compact all but the oldest ``n_retained`` versions, preserving tombstones to keep masking retained rows."""
        to_compact = manifest.live[n_retained:]
        tombstone_versions = [
            version for version in to_compact if version.n_deleted and n_retained
        ]
        df = self._combine(to_compact).repartitionByRange(*self.key)
        self._commit(
            manifest,
            n_retained,
            df,
            self._scan(tombstone_versions, "deleted") if tombstone_versions else None,
            {},
        )

    def _commit(
        self,
        manifest: _Manifest,
        n_retained: int,
        df: DataFrame,
        deleted: DataFrame | None,
        extras: Mapping[str, DataFrame],
    ) -> _Manifest:
        version_id = manifest.number + 1
        with folders.staging_folder(self.spark, self.path) as staging:
            n_rows, n_keys = self._write(df, f"{staging}/next/rows")
            n_deleted = 0
            if deleted is not None:
                n_deleted, _ = self._write(
                    deleted.select(*self.key).distinct(), f"{staging}/next/deleted"
                )
            for name, side_table in extras.items():
                side_table.write.parquet(f"{staging}/next/extras/{name}")
            if not (n_rows or n_deleted or extras or n_retained < len(manifest.live)):
                return manifest
            live = [
                *manifest.live[:n_retained],
                _Version(version_id, n_rows, n_keys, n_deleted),
            ]
            manifest = _Manifest(
                version_id,
                live,
                manifest.labels,
                {**manifest.extras, **dict.fromkeys(extras, version_id)},
            )
            folders.write_text(
                self.spark,
                f"{staging}/next/manifest.json",
                json.dumps(asdict(manifest)),
            )
            folders.move(self.spark, f"{staging}/next", self._folder(version_id))
        folders.write_text(self.spark, f"{self.path}/_newest", f"{version_id}\n")
        return manifest

    def _write(self, df: DataFrame, path: str) -> tuple[int, int]:
        """Write ``df`` sorted by key within partitions, and return its row count and approximate distinct key count."""
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.approx_count_distinct(
            F.xxhash64(*self.key), 0.2
        ).alias("keys")
        df.sortWithinPartitions(*self.key).observe(observation, *metrics).write.parquet(
            path
        )
        return observation.get["rows"], observation.get["keys"]

    def _manifest(self) -> _Manifest:
        """Load the latest manifest via the ``_newest`` version hint. List the folder only if the hint is unreadable."""
        hint, hint_path = "", f"{self.path}/_newest"
        if folders.exists(self.spark, hint_path):
            with suppress(Py4JJavaError):
                hint = folders.read_text(self.spark, hint_path)
        version_id = int(
            hint
            if hint.endswith("\n")
            else max(folders.children(self.spark, self.path), default=0)
        )
        while folders.exists(self.spark, self._folder(version_id + 1)):
            version_id += 1
        if not version_id:
            return _Manifest()
        metadata = json.loads(
            folders.read_text(self.spark, f"{self._folder(version_id)}/manifest.json")
        )
        return _Manifest(
            **metadata | {"live": [_Version(*version) for version in metadata["live"]]}
        )

    def _numbered(self, versions: Sequence[_Version], subfolder: str) -> DataFrame:
        version_id = F.regexp_extract(
            "_metadata.file_path", _VERSION_PATH_PATTERN, 1
        ).cast("bigint")
        return self._scan(versions, subfolder).withColumn("_version", version_id)

    def _scan(self, versions: Sequence[_Version], subfolder: str) -> DataFrame:
        return read_parquet_paths(
            self.spark,
            self.schema,
            [f"{self._folder(version.number)}/{subfolder}" for version in versions],
        )

    def _folder(self, version_id: int) -> str:
        return f"{self.path}/{version_id:010d}"


def _count_versions_to_skip(versions: Sequence[_Version], max_versions: int) -> int:
    """Count the oldest versions to skip in compaction: through the last one larger than all newer versions combined."""
    sizes = [version.n_rows + version.n_deleted for version in versions]
    return max(
        (
            count
            for count in range(1, max_versions)
            if sizes[count - 1] > sum(sizes[count:])
        ),
        default=0,
    )


def _split_label(label: str) -> tuple[str, int]:
    prefix, sequence_number = re.fullmatch(r"(.*?)([0-9]*)", label, re.DOTALL).groups()
    return (f"{prefix}#", int(sequence_number)) if sequence_number else (prefix, 0)
