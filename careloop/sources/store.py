"""Publish a job's output tables atomically.

Parquet has no transactions, so each write goes to a new directory (a *part*), and a run commits by
creating one small manifest (a *release* file) that lists the parts of every table::

    <output>/_releases/0000000007.json
    <output>/tracker_events/0000000007-1f0c9a2e/part-*.parquet

Readers use the latest release. An interrupted run leaves only unreferenced parts, a job may read
and write the same location, and published data is never overwritten or deleted.
"""

import json
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from careloop.sources.files import Location
from careloop.sources.lookup import PAGE_ROWS, build_key_range_filter
from careloop.sources.schemas import TABLE_SCHEMAS
from careloop.sources.scratch import resolve_output_location

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_MAX_PARTS = 8
_MAX_ATTEMPTS = 100
# A release manifest that is still incomplete after this timeout was left by a crashed run.
_ABANDONED_AFTER = timedelta(minutes=1)
_TOMBSTONE_COLUMN = "_withdrawn"


@dataclass
class _TableEntry:
    """A table's entry in a release manifest. With a ``key``, rows in later parts supersede earlier matches."""

    schema: dict = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    order: list[str] = field(default_factory=list)


class Store:
    """The tables at one location: its latest release plus this instance's unpublished writes.

    ``facts`` holds small JSON metadata values saved with a release, such as a job's row counts. Each value
    persists until a later release overwrites it. Without a location, tables are written to scratch space.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = resolve_output_location(spark, location)
        self._releases = self.location / "_releases"
        self.reopen()

    def reopen(self) -> None:
        """Load the latest complete release, discarding unpublished writes."""
        latest_version = int((self._releases.last_name() or "0").removesuffix(".json"))
        manifest = next(
            filter(None, map(self._read_release, range(latest_version, 0, -1))), {}
        )
        self.release: int = manifest.get("release", 0)
        self.facts: dict = manifest.get("facts", {})
        self._tables = {
            name: _TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return _drop_tombstones(self._merged(name, self._tables[name].parts))

    def read_unmerged(self, name: str) -> DataFrame:
        """Read all parts in one scan, including superseded rows and tombstones. Useful for detecting hot keys."""
        return self._scan(name, self._tables[name].parts)

    def read_from(
        self, name: str, keys_df: DataFrame, key: str, onward: str | None = None
    ) -> DataFrame:
        """Read at least the rows whose ``key`` is in ``keys_df``. A table sorted by ``key`` skips most other rows.

        With ``onward``, each key is only required from its minimum value of that column.
        """
        table = self._tables[name]
        range_filter = build_key_range_filter(keys_df, key, onward)
        key_filter = range_filter if key in table.key and not onward else "true"
        return _drop_tombstones(self._merged(name, table.parts, key_filter)).where(
            range_filter
        )

    def unseen(self, name: str, df: DataFrame, id_col: str) -> DataFrame:
        """Deduplicate on ``id_col`` and return the rows whose id is not yet in the table."""
        deduplicated_df = df.dropDuplicates([id_col])
        if name not in self:
            return deduplicated_df
        return deduplicated_df.join(
            self.read_from(name, df, id_col), id_col, "left_anti"
        ).select(df.columns)

    def newer(self, name: str, df: DataFrame, key: str, seq_col: str) -> DataFrame:
        """Return the rows whose key is new or whose ``seq_col`` exceeds the value stored for that key."""
        if name not in self:
            return df
        recent_df = self._scan(name, self._tables[name].parts).where(
            col(seq_col) >= df.agg(F.min(seq_col)).first()[0]
        )
        stored_df = recent_df.selectExpr(f"{key} AS _key", f"{seq_col} AS _number")
        return df.join(
            stored_df, expr(f"{key} = _key AND {seq_col} <= _number"), "left_anti"
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's part directories, oldest first. After :meth:`replace` there is only one."""
        return [self._path(name, part) for part in self._tables[name].parts]

    def unlisted_folders(self) -> list[str]:
        """Return parts not referenced by the latest release. They can be deleted once no run or reader uses them."""
        return [
            self._path(name, part)
            for name, table in self._tables.items()
            for part in (self.location / name).names()
            if part not in table.parts
        ]

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table and return the written rows. Each file is sorted by ``order``."""
        self._tables[name] = _TableEntry(order=list(order))
        return self._add_part(name, df, partition_by)

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append to the table and return the written rows."""
        self._tables.setdefault(name, _TableEntry(file_format=file_format)).order = (
            list(order)
        )
        self._compact(name)
        return self._add_part(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        withdraw: Column | None = None,
    ) -> DataFrame:
        """Upsert one row per key without rewriting the table, and return the upserted rows.

        Rows for which ``withdraw`` is true become tombstones that delete their key from the table.
        """
        table = self._tables.setdefault(name, _TableEntry())
        table.key = table.order = list(key)
        self._compact(name)
        is_tombstone = lit(False) if withdraw is None else withdraw
        df = df.withColumn(_TOMBSTONE_COLUMN, is_tombstone)
        return _drop_tombstones(
            self._add_part(
                name,
                df if table.parts else df.where(f"{_TOMBSTONE_COLUMN} IS NOT TRUE"),
            )
        )

    def publish(self, **facts) -> None:
        """Commit all pending writes atomically. Fails if a concurrent run has published here first."""
        self.facts |= facts
        version = self.release + 1
        while self._is_abandoned(version):
            version += 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        self._release_file(version).write_text(
            json.dumps({"release": version, "facts": self.facts, "tables": tables})
        )
        self.release = version
        log.info(
            "published release %d at %s: %s",
            version,
            self.location.path,
            json.dumps(facts),
        )

    def on_newest(self, write_and_publish: Callable[[], Result]) -> Result:
        """Run ``write_and_publish`` against the latest release, retrying on commit conflicts with other runs."""
        for _ in range(_MAX_ATTEMPTS - 1):
            self.reopen()
            with suppress(FileExistsError):
                return write_and_publish()
            log.info(
                "another run has published at %s; starting over", self.location.path
            )
            time.sleep(1)
        self.reopen()
        return write_and_publish()

    def _release_file(self, version: int) -> Location:
        return self._releases / f"{version:010d}.json"

    def _read_release(self, version: int) -> dict | None:
        with suppress(json.JSONDecodeError):
            return json.loads(self._release_file(version).read_text())

    def _is_abandoned(self, version: int) -> bool:
        manifest_file = self._release_file(version)
        return (
            manifest_file.exists()
            and manifest_file.age() > _ABANDONED_AFTER
            and not self._read_release(version)
        )

    def _path(self, name: str, part: str) -> str:
        return (self.location / name / part).path

    def _add_part(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        table = self._tables[name]
        part = f"{self.release + 1:010d}-{uuid4().hex[:8]}"
        options = {"parquet.page.row.count.limit": PAGE_ROWS} if table.order else {}
        df = df.sortWithinPartitions(*table.order) if table.order else df
        out_df = TABLE_SCHEMAS[name].to_stored(df) if name in TABLE_SCHEMAS else df
        out_df.write.save(
            self._path(name, part),
            table.file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )
        table.schema = out_df.schema.jsonValue()
        table.parts.append(part)
        return self._scan(name, [part])

    def _scan(self, name: str, parts: list[str]) -> DataFrame:
        table = self._tables[name]
        paths = [self._path(name, part) for part in parts]
        df = self.spark.read.load(
            paths, table.file_format, StructType.fromJson(table.schema)
        )
        return TABLE_SCHEMAS[name].from_stored(df) if name in TABLE_SCHEMAS else df

    def _merged(
        self, name: str, parts: list[str], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Merge parts on read. Parts are only filtered, so predicate pushdown and column pruning reach every scan."""
        key_columns = self._tables[name].key
        if not key_columns:
            return self._scan(name, parts)
        join_condition = expr(
            " AND ".join(f"{column} <=> _newer_{column}" for column in key_columns)
        )
        merged_df = self._scan(name, parts[-1:])
        for i, part in enumerate(parts[:-1], 1):
            newer_df = self._scan(name, parts[i:]).where(key_filter)
            newer_df = newer_df.selectExpr(
                *(f"{column} AS _newer_{column}" for column in key_columns)
            )
            merged_df = merged_df.unionByName(
                self._scan(name, [part]).join(newer_df, join_condition, "left_anti")
            )
        return merged_df

    def _compact(self, name: str) -> None:
        """Compact the newest parts into one to keep reads cheap.

        An older part is included only once the newer parts' combined size reaches its own, so small
        updates never cause a large part to be rewritten.
        """
        table = self._tables[name]
        if len(table.parts) < _MAX_PARTS:
            return
        sizes = [(self.location / name / part).size() for part in table.parts]
        max_start = len(sizes) - 2
        start = next(
            (i for i in range(max_start) if sizes[i] <= sum(sizes[i + 1 :])), max_start
        )
        merged_df = self._merged(name, table.parts[start:])
        if start == 0 and _TOMBSTONE_COLUMN in merged_df.columns:
            merged_df = merged_df.where(f"{_TOMBSTONE_COLUMN} IS NOT TRUE")
        del table.parts[start:]
        self._add_part(
            name,
            merged_df.repartitionByRange(*table.order) if table.order else merged_df,
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if _TOMBSTONE_COLUMN not in df.columns:
        return df
    return df.where(f"{_TOMBSTONE_COLUMN} IS NOT TRUE").drop(_TOMBSTONE_COLUMN)
