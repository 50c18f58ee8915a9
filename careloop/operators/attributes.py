"""Upsert, update-only and insert-only writes to patient attributes.

A patient has at most one value per attribute but may be written through several enrollments, so
writes are aggregated to one row per patient and attribute before being joined to the stored values.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from careloop.config import JOB_USER
from careloop.functions.dates import moment
from careloop.sources.schemas import ATTRIBUTE_COLUMNS

KEY_COLUMNS = ["patient_id", "attribute_id"]
UPSERT_OUTCOMES = ("inserted", "updated", "kept")


def aggregate_writes(writes: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Fold ``(enrollment_id, attribute_id, seq, value, written_at)`` per patient and attribute.

    Gives ``first`` (``seq``, ``value`` and the enrollment's ``created``) and ``last`` (``seq``,
    ``value``, ``written_at``). Writes without a patient are left out. Folding by enrollment first
    means that a hot enrollment reaches the join as a single row.
    """
    per_enrollment = writes.groupBy("enrollment_id", "attribute_id").agg(
        F.expr("min(struct(seq, value)) AS first"),
        F.expr("max(struct(seq, value, written_at)) AS last"),
    )
    joined = per_enrollment.join(
        enrollments.where("patient_id IS NOT NULL"), "enrollment_id"
    )
    return merge_aggregated_writes(
        joined.selectExpr(
            *KEY_COLUMNS, "struct(first.seq, first.value, created) AS first", "last"
        )
    )


def merge_aggregated_writes(
    aggregated_writes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge aggregated writes by key. Row order and duplicates do not affect ``first`` or ``last``."""
    return aggregated_writes.groupBy(*KEY_COLUMNS).agg(
        F.expr("min(first) AS first"), F.expr("max(last) AS last"), *extra_aggs
    )


def upsert(values: DataFrame, aggregated_writes: DataFrame) -> DataFrame:
    """Upsert aggregated writes into the stored values and add each row's ``outcome``.

    Existing rows keep ``created``. New rows take it from the enrollment of their first write.
    """
    joined = values.withColumn("is_stored", lit(True)).join(
        aggregated_writes, KEY_COLUMNS, "full"
    )
    merge_exprs = {
        "value": "IF(last IS NULL, value, last.value)",
        "created": "IF(is_stored, created, first.created)",
        "lastupdated": "IF(last IS NULL, lastupdated, last.written_at)",
        "storedby": f"IF(last IS NULL, storedby, '{JOB_USER}')",
        "outcome": "CASE WHEN last IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END",
    }
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in merge_exprs.items()}
    ).drop("is_stored", "first", "last")


def update(values: DataFrame, writes: DataFrame, touch: Column) -> DataFrame:
    """Overwrite stored values from one ``(patient_id, attribute_id, value, written_at)`` per key.

    Nothing is inserted. Adds ``old_value`` and ``updated``. ``lastupdated`` and ``storedby`` follow
    the write only where ``touch`` is true.
    """
    joined = values.join(
        writes.selectExpr(*KEY_COLUMNS, "struct(value, written_at) AS write"),
        KEY_COLUMNS,
        "left",
    )
    is_updated = F.expr("write IS NOT NULL")
    return joined.withColumns(
        {
            "old_value": col("value"),
            "updated": is_updated,
            "value": F.expr("IF(write IS NULL, value, write.value)"),
            "lastupdated": when(is_updated & touch, col("write.written_at")).otherwise(
                col("lastupdated")
            ),
            "storedby": when(is_updated & touch, JOB_USER).otherwise(col("storedby")),
        }
    ).drop("write")


def get_rows_to_insert(
    values: DataFrame, writes: DataFrame, as_of: datetime
) -> DataFrame:
    """The rows to append for one ``(patient_id, attribute_id, value)`` per key: those not stored yet."""
    audit_cols = {
        "created": moment(as_of),
        "lastupdated": moment(as_of),
        "storedby": lit(JOB_USER),
    }
    return (
        writes.join(values, KEY_COLUMNS, "left_anti")
        .withColumns(audit_cols)
        .select(ATTRIBUTE_COLUMNS)
    )
