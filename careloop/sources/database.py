"""JDBC access to the tracker's relational database.

Timestamps are read and written as strings. JDBC timestamps are converted through each JVM's time zone,
which shifts wall-clock times that fall into a daylight-saving gap.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from careloop.config import JOB_USER
from careloop.sources.schemas import TableSchema

SETTINGS_PREFIX = "spark.careloop.database."

# Maps logical table names to physical table names in the tracker's database.
DATABASE_TABLES = {
    "tracker_events": "programstageinstance",
    "enrollments": "programinstance",
    "patients": "trackedentityinstance",
    "attribute_values": "trackedentityattributevalue",
    "program_stages": "programstage",
    "attribute_types": "trackedentityattribute",
    "org_units": "organisationunit",
}

_DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
_MAX_RANGE_ROWS = 2_000_000
_HISTOGRAM_BINS = 256
_DERBY_TRANSACTION_ROWS = 10_000


class Database:
    """A JDBC client configured by the session's ``spark.careloop.database.*`` settings.

    ``url`` is required. All other settings, such as ``user`` and ``password``, are passed as JDBC options.
    """

    def __init__(self, spark: SparkSession):
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise LookupError(
                f"set {SETTINGS_PREFIX}url to the JDBC address of the tracker's database"
            )
        self._spark = spark
        self._url = settings.pop("url")
        self._options = _DEFAULT_OPTIONS | settings
        # Derby runs on a JVM, so even its casts between timestamps and strings use that JVM's time zone.
        self._is_derby = self._url.startswith("jdbc:derby:")

    def count(self, table: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        return self._ask(f"SELECT COUNT(*) AS n FROM {table}")[0][0]

    def read(self, table: str, schema: TableSchema, num_partitions: int) -> DataFrame:
        """Read a table with its declared schema over ``num_partitions`` connections, split on its first column."""
        select_list = ", ".join(
            (
                f"{self._time_as_text(name)} AS {name}"
                if dtype == "timestamp_ntz"
                else name
            )
            for name, dtype in schema.columns.items()
        )
        predicates = self.balanced_ranges(
            table, next(iter(schema.columns)), num_partitions
        )
        df = self._spark.read.jdbc(
            self._url,
            f"(SELECT {select_list} FROM {table}) extracted",
            predicates=predicates,
            properties=self._options,
        )
        typed_columns = (
            col(name).cast(dtype).alias(name) for name, dtype in schema.columns.items()
        )
        return schema.from_stored(df.select(*typed_columns)).coalesce(num_partitions)

    def balanced_ranges(
        self, table: str, column: str, num_partitions: int
    ) -> list[str]:
        """Return range predicates that split a table into similarly sized partitions, even if its ids are skewed."""
        bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n FROM {table}"
        low, high, total = self._ask(bounds_query)[0]
        rows_per_range = min(total // num_partitions + 1, _MAX_RANGE_ROWS)
        boundaries, cumulative_rows = [], 0
        for first_id, row_count in (
            self._histogram(table, column, low, high, rows_per_range // 4 + 1)
            if total
            else ()
        ):
            if cumulative_rows >= rows_per_range * (len(boundaries) + 1):
                boundaries.append(first_id)
            cumulative_rows += row_count
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def in_short_transactions(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Repartition rows to keep :meth:`append` transactions small, if the database requires it.

        Derby holds a lock on its heap for every inserted row until the inserting task commits.
        """
        num_partitions = (
            df.count() // _DERBY_TRANSACTION_ROWS + 1 if self._is_derby else 1
        )
        return (
            df.repartitionByRange(num_partitions, *key_columns)
            if num_partitions > 1
            else df
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in parallel with timestamps cast to strings, creating the table if it does not exist."""
        string_casts = {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        df.withColumns(string_casts).write.jdbc(
            self._url, table, "append", self._options
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def upsert_attribute(
        self, table: str, attribute_id: int, updates_df: DataFrame
    ) -> None:
        """Upsert one attribute from one ``(patient_id, value, created, lastupdated)`` row per patient.

        Existing rows keep their ``created`` timestamp.
        """
        join_condition = f't.trackedentityinstanceid = s."patient_id" AND t.trackedentityattributeid = {attribute_id}'
        created = self._staged_time("created")
        lastupdated = self._staged_time("lastupdated")
        with self._staged(updates_df, "patient_id") as staging:
            self.execute(
                f"""UPDATE {table} t
                    SET value = (SELECT s."value" FROM {staging} s WHERE {join_condition}),
                        lastupdated = (SELECT {lastupdated} FROM {staging} s WHERE {join_condition}),
                        storedby = '{JOB_USER}'
                    WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {join_condition})""",
                f"""INSERT INTO {table}
                        (trackedentityinstanceid, trackedentityattributeid, value, created, lastupdated, storedby)
                    SELECT s."patient_id", {attribute_id}, s."value", {created}, {lastupdated}, '{JOB_USER}'
                    FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {join_condition})""",
            )

    def update_events(
        self, table: str, updates_df: DataFrame, payload_type: str
    ) -> None:
        """Update status and payload from one ``(event_id, status, payload, lastupdated)`` row per event.

        Uses optimistic locking: an event whose stored ``lastupdated`` differs was edited by a user and is skipped.
        """
        id_match = 't.programstageinstanceid = s."event_id"'
        expected_ts = self._staged_time("lastupdated")
        is_unmodified = f"t.lastupdated = {expected_ts} OR t.lastupdated IS NULL AND {expected_ts} IS NULL"
        with self._staged(updates_df, "event_id") as staging:
            self.execute(
                f"""UPDATE {table} t
                    SET status = (SELECT s."status" FROM {staging} s WHERE {id_match}),
                        eventdatavalues = (SELECT CAST(s."payload" AS {payload_type}) FROM {staging} s WHERE {id_match})
                    WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {id_match} AND ({is_unmodified}))"""
            )

    @contextmanager
    def _staged(self, df: DataFrame, key: str) -> Iterator[str]:
        """Load a staging table in parallel so that one transaction can apply its rows, and drop it on exit."""
        staging = f"careloop_staging_{uuid4().hex}"
        self.append(staging, df.limit(0))
        try:
            self.append(staging, self.in_short_transactions(df, key))
            self.execute(
                # Add the identity column after loading: an inserting task fails if the identity sequence is locked.
                f"ALTER TABLE {staging} ADD COLUMN row_no BIGINT GENERATED ALWAYS AS IDENTITY",
                f'CREATE INDEX {staging}_key ON {staging} ("{key}", row_no)',
                # Deduplicate by key: a task lost just after its commit is retried and inserts its rows twice.
                f"""DELETE FROM {staging} s WHERE EXISTS (
                        SELECT 1 FROM {staging} e WHERE e."{key}" = s."{key}" AND e.row_no < s.row_no)""",
            )
            yield staging
        finally:
            self.execute(f"DROP TABLE {staging}")

    def _histogram(
        self, table: str, column: str, low: int, high: int, max_rows: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each bin's first id and row count in order, counting in the database and splitting oversized bins."""
        bin_width = (high - low) // _HISTOGRAM_BINS + 1
        bins = self._ask(f"""SELECT MIN(id) AS lo, MAX(id) AS hi, COUNT(*) AS n
                FROM (SELECT {column} AS id, {column} / {bin_width} AS bin FROM {table}
                      WHERE {column} BETWEEN {low} AND {high}) binned
                GROUP BY bin""")
        for first_id, last_id, row_count in sorted(bins):
            if row_count > max_rows and first_id < last_id:
                yield from self._histogram(table, column, first_id, last_id, max_rows)
            else:
                yield first_id, row_count

    def _ask(self, aggregate_query: str) -> list[Row]:
        return self._spark.read.jdbc(
            self._url, f"({aggregate_query}) answer", properties=self._options
        ).collect()

    def _time_as_text(self, column: str) -> str:
        varchar_expr = f"CAST({column} AS VARCHAR(32))"
        if self._is_derby:
            return f"CHAR(DATE({column})) || ' ' || CHAR(TIME({column})) || SUBSTR({varchar_expr}, 20)"
        return varchar_expr

    def _staged_time(self, column: str) -> str:
        varchar_expr = f'CAST(s."{column}" AS VARCHAR(32))'
        return (
            f"TIMESTAMP({varchar_expr})"
            if self._is_derby
            else f"CAST({varchar_expr} AS TIMESTAMP)"
        )
