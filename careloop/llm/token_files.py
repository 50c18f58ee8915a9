"""Per-document token counts for flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from careloop.llm.arrays import to_list_array
from careloop.llm.execution import settle
from careloop.session import get_task_count

_BLOCKS_SCHEMA = "path string, block long, file_tokens long, separators array<long>"


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and byte ``length`` of each token file in a directory, without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
        .select("path", "length")
    )


def count_document_tokens(
    files: DataFrame, separator: int, *, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return one row per document in the listed files, with path, ordinal, start, n_tokens and is_terminated.

    ``ordinal`` is the document's index in its file and ``start`` is its token offset, both zero-based.
    ``n_tokens`` excludes the separator, so consecutive separators yield an empty document. Tokens after
    a file's last separator form an unterminated document. Incomplete trailing tokens, empty files and
    rows with a null path or length are ignored. Duplicate paths are read once.

    Files are read in parallel blocks, with one vectorized comparison per block. A prefix scan over one
    summary row per block then gives the number of documents completed before each block and the start
    offset of the current one. Files and documents can therefore be far larger than a task's memory.
    """
    file_sizes = (
        files.where("path IS NOT NULL")
        .groupBy("path")
        .agg(expr(f"max(length) DIV {np.dtype(dtype).itemsize} AS file_tokens"))
        .where("file_tokens > 0")
    )
    last_block = expr(f"(file_tokens - 1) DIV {block_tokens}")
    blocks = settle(
        file_sizes.select(
            "path", explode(sequence(lit(0), last_block)).alias("block"), "file_tokens"
        )
        .repartition(get_task_count(files.sparkSession), "path", "block")
        .mapInArrow(
            partial(_find_separators, separator, np.dtype(dtype), block_tokens),
            _BLOCKS_SCHEMA,
        )
        .selectExpr(
            "*",
            "size(separators) AS found",
            "try_element_at(separators, -1) AS last_found",
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "block",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias("ended_before"),
        coalesce(F.max("last_found").over(preceding_window) + 1, lit(0)).alias(
            "open_since"
        ),
    )
    is_unterminated = (col("block") == last_block) & ~col("last_found").eqNullSafe(
        col("file_tokens") - 1
    )
    ends = when(
        is_unterminated, array_append("separators", col("file_tokens"))
    ).otherwise(col("separators"))
    spans_sql = "transform(ends, (end, n) -> struct(n, IF(n = 0, open_since, get(ends, n - 1) + 1) AS start, end))"
    return (
        blocks.join(block_offsets, ["path", "block"])
        .withColumn("ends", ends)
        .selectExpr(
            "path",
            "ended_before",
            "file_tokens",
            f"inline({spans_sql}) AS (n, start, end)",
        )
        .selectExpr(
            "path",
            "ended_before + n AS ordinal",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS is_terminated",
        )
    )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path. Supports local, HDFS, S3 and GCS."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def _find_separators(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            offset = block["block"] * block_tokens
            count = min(block_tokens, block["file_tokens"] - offset)
            file_system, path = resolve_file_system(block["path"])
            with file_system.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(count * dtype.itemsize, offset * dtype.itemsize),
                    dtype,
                    count,
                )
            positions = offset + np.flatnonzero(tokens == separator)
            yield batch[i : i + 1].append_column(
                "separators", to_list_array(positions, np.array([0, len(positions)]))
            )
