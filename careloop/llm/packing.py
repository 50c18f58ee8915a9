"""Pack tokenized documents into training sequences with little padding.

Token ids are stored as binary values of little-endian 32-bit integers, as returned by ``packed_token_ids``.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from careloop.llm.execution import settle
from careloop.llm.packing_plan import Layout, plan_layouts
from careloop.session import get_task_count

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)
_MIN_GROUP_ROWS = 64
_MAX_GROUP_ROWS = 2**20


def split_into_pieces(documents: DataFrame, window: int = 2048) -> DataFrame:
    """Split each document's ``ids`` into full windows plus a remainder. Documents that fit are not split.

    Returns doc_id, start (the piece's token offset), length, doc_tokens and the piece's ids. Documents
    with null or empty ids produce no rows. Null and duplicate doc_ids get no special handling.
    """
    sized_df = documents.selectExpr(
        "doc_id", "ids", "coalesce(octet_length(ids), 0) DIV 4 AS doc_tokens"
    )
    starts = expr(f"IF(doc_tokens > 0, sequence(0L, doc_tokens - 1, {window}), NULL)")

    def split_ids(ids: Column) -> Column:
        def build_piece(start: Column) -> Column:
            return struct(
                start.alias("start"),
                substr(ids, 4 * start + 1, lit(4 * window)).alias("ids"),
            )

        return transform(starts, build_piece)

    # The one-element array binds the ids to a lambda variable, which avoids copying them from the row for every piece.
    pieces = transform(array("ids"), split_ids)[0]
    return sized_df.select("doc_id", "doc_tokens", inline(pieces)).selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {window}) AS length",
        "doc_tokens",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, window: int = 2048, *, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0.

    Only ``length`` is required, and it must be between 1 and ``window``. Other columns are passed through,
    but any existing ``sequence_id`` or ``offset`` is replaced. Duplicate rows each get their own slot.

    :func:`plan_layouts` builds a packing plan from the length histogram, which has at most ``window``
    rows. Each piece is then mapped to a slot in the plan by its rank among pieces of the same length.
    Ranks are computed in salted groups so that a frequent length does not become a hot key.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(
        *(col("row")[name] for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    hashed_df = settle(
        pieces.select(col("length").cast("long"), struct("*").alias("row")).withColumn(
            "lot", row_hash
        )
    )
    histogram = dict(
        hashed_df.groupBy(when(col("length").between(1, window), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}"
        )

    rows_per_group = min(
        max(sum(histogram.values()) // (4 * get_task_count(spark)), _MIN_GROUP_ROWS),
        _MAX_GROUP_ROWS,
    )
    groups_by_length = [
        histogram.get(length, 0) // rows_per_group + 1 for length in range(window + 1)
    ]
    salt_counts = from_json(lit(str(groups_by_length)), "array<long>")
    salted_df = hashed_df.withColumn(
        "salt", pmod("lot", get(salt_counts, col("length").cast("int")))
    )
    rank_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .selectExpr(
            "length",
            "salt",
            "sum(count) OVER (PARTITION BY length ORDER BY salt) - count AS before",
        )
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("lot")) - 1
    )
    # The plan's size depends on the window and not on the number of pieces, so it can be broadcast.
    slots_df = spark.createDataFrame(
        _slots(plan_layouts(histogram, window, depth, bins))
    )
    return (
        salted_df.join(rank_offsets_df, ["length", "salt"])
        .withColumn("rank", col("before") + rank_in_group)
        .join(broadcast(slots_df), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, n_tokens, ids and piece boundaries.

    The ids are padded to ``window`` unless the token count is a power of two, since trainers batch those as is.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)))"
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat(aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)), {padding}) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start)) AS pieces",
        )
    )


def _slots(layouts: list[tuple[Layout, int]]) -> pa.Table:
    """Build a lookup table that maps consecutive rank ranges of each length to their slots in the layouts."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for layout, count in layouts:
        offset = 0
        for length, multiplicity in layout:
            first_rank = next_rank[length]
            next_rank[length] += multiplicity * count
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    multiplicity,
                    first_sequence,
                    offset,
                )
            )
            offset += multiplicity * length
        first_sequence += count
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )
