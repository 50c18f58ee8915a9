"""Typed access to the tables of one tracker."""

import os
from collections.abc import Sequence
from dataclasses import astuple
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from careloop.config import PROGRAM, Program
from careloop.sources.files import Location
from careloop.sources.schemas import TABLE_SCHEMAS
from careloop.sources.store import Store

Source = str | Sequence[str]

_MAX_CODE_LIST_BYTES = 8 * 2**20


class Tracker:
    """A reader for tracker tables at one or more locations, exposing short column names.

    A location holds ``<table>.parquet`` files or directories, tables published by an earlier job, or
    both, in which case published tables take precedence. Each table is read from the first location
    that contains it, so ``[output, base]`` overlays a job's output on its input.
    """

    def __init__(self, spark: SparkSession, source: Source, program: Program = PROGRAM):
        self.spark = spark
        self.program = program
        locations = [source] if isinstance(source, str | os.PathLike) else source
        self._stores = [Store(spark, location) for location in locations]

    def table(self, name: str, verify: bool = False) -> DataFrame:
        """Read a table with its declared schema. With ``verify``, reject files that do not match it."""
        table_schema = TABLE_SCHEMAS[name]
        for store in self._stores:
            if name in store:
                return store.read(name).select(*table_schema.short_names.values())
            location = store.location / f"{name}.parquet"
            if location.exists():
                if verify:
                    table_schema.check(
                        name, self.spark.read.parquet(location.path).schema
                    )
                return table_schema.from_stored(
                    self.spark.read.schema(table_schema.ddl).parquet(location.path)
                )
        raise self._not_found(name)

    def code_list(self, name: str) -> DataFrame:
        """Read a lookup table that does not grow with patient count, with a broadcast hint if its files are small."""
        df = self.table(name)
        size_bytes = sum(
            Location(self.spark, unquote(file)).size() for file in df.inputFiles()
        )
        return broadcast(df) if size_bytes <= _MAX_CODE_LIST_BYTES else df

    def reload(self) -> None:
        """Reopen the stores and invalidate cached patients, enrollments and attributes for long-running streams."""
        self._stores = [
            Store(self.spark, store.location.path) for store in self._stores
        ]
        for property_name in (
            "patients",
            "enrollments",
            "attribute_values",
            "status_rows",
            "working_list",
        ):
            vars(self).pop(property_name, None)

    def revise(
        self, store: Store, name: str, full_df: DataFrame, changed_df: DataFrame
    ) -> DataFrame:
        """Write a new version of a table and return it.

        A job running in place on its own output upserts only ``changed_df``; any other overwrites with ``full_df``.
        """
        primary = self._stores[0]
        in_place = name in primary and (primary.location.uri, primary.release) == (
            store.location.uri,
            store.release,
        )
        if not in_place or store.read(name).columns != full_df.columns:
            return store.replace(name, full_df)
        store.upsert(name, changed_df.select(full_df.columns), TABLE_SCHEMAS[name].key)
        return store.read(name)

    def files(self, name: str) -> Location:
        """Return the Parquet file or directory of an externally supplied table."""
        for store in self._stores:
            location = store.location / f"{name}.parquet"
            if location.exists():
                return location
        raise self._not_found(name)

    @cached_property
    def events(self) -> DataFrame:
        """The snapshot of all events."""
        return self.table("tracker_events")

    @cached_property
    def changes(self) -> DataFrame:
        """The raw change feed, including duplicates."""
        return self.table("event_changes")

    @cached_property
    def enrollments(self) -> DataFrame:
        """Each enrollment with its patient, org unit and status."""
        return self.table("enrollments")

    @cached_property
    def patients(self) -> DataFrame:
        """Each patient with their uid."""
        return self.table("patients")

    @cached_property
    def attribute_values(self) -> DataFrame:
        """The attribute values, with at most one row per patient and attribute."""
        return self.table("attribute_values")

    @cached_property
    def is_visit(self) -> Column:
        """True for events and changes of the visit stage."""
        return self.in_stage(self.program.visit_stage)

    @cached_property
    def is_call(self) -> Column:
        """True for events and changes of the call stage."""
        return self.in_stage(self.program.call_stage)

    @cached_property
    def visits(self) -> DataFrame:
        """All visits in the snapshot, regardless of status and including soft-deleted ones."""
        return self.events.where(self.is_visit)

    @cached_property
    def calls(self) -> DataFrame:
        """All calls in the snapshot, regardless of status and including soft-deleted ones."""
        return self.events.where(self.is_call)

    @cached_property
    def status_rows(self) -> DataFrame:
        """The attribute values that indicate whether a patient is active, deceased or transferred."""
        return self.attribute_rows(self.program.status_attribute)

    @cached_property
    def working_list(self) -> DataFrame:
        """The attribute values that hold each patient's working-list state."""
        return self.attribute_rows(self.program.working_list_attribute)

    @property
    def working_list_id(self) -> int:
        """The attribute id used for new working-list rows."""
        uid = self.program.working_list_attribute
        if uid not in self._attribute_ids:
            raise LookupError(
                f"attribute_types has no working-list attribute with uid {uid}"
            )
        return self._attribute_ids[uid]

    def in_stage(self, uid: str) -> Column:
        """Return a pushdown filter for one of the program's stages. Unknown uids match nothing."""
        return _equals("stage_id", self._stage_ids.get(uid))

    def is_attribute(self, uid: str) -> Column:
        """Return a pushdown filter for one of the program's attributes, like :meth:`in_stage`."""
        return _equals("attribute_id", self._attribute_ids.get(uid))

    def attribute_rows(self, uid: str) -> DataFrame:
        """Return the stored values of one attribute, at most one per patient."""
        return self.attribute_values.where(self.is_attribute(uid))

    def with_attribute_rows(self, uid: str, replacement_df: DataFrame) -> DataFrame:
        """Return the full attribute values table with one attribute's rows replaced by ``replacement_df``."""
        other_attributes_df = self.attribute_values.where(~self.is_attribute(uid))
        return other_attributes_df.unionByName(
            replacement_df.select(other_attributes_df.columns)
        )

    def requests(self, kind: str) -> DataFrame:
        """Return the pending event requests that exactly match ``kind``."""
        return self.table("event_requests").where(col("kind") == kind)

    @cached_property
    def _stage_ids(self) -> dict[str, int]:
        return self._program_ids("program_stages")

    @cached_property
    def _attribute_ids(self) -> dict[str, int]:
        return self._program_ids("attribute_types")

    def _program_ids(self, table: str) -> dict[str, int]:
        """Map the program's uids to ids. Uids are unique, so this collects at most one row per program field."""
        table_schema = TABLE_SCHEMAS[table]
        matched_df = self.table(table).where(
            col(table_schema.uid_name).isin(*astuple(self.program))
        )
        return dict(
            matched_df.select(table_schema.uid_name, *table_schema.key).collect()
        )

    def _not_found(self, name: str) -> FileNotFoundError:
        searched_paths = ", ".join(store.location.path for store in self._stores)
        return FileNotFoundError(f"table {name} is not in {searched_paths}")


def _equals(column: str, value: int | None) -> Column:
    return expr("false" if value is None else f"{column} = {value}")
