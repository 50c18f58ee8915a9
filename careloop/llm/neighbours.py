"""Approximate nearest neighbour search by inner product, using windows on shifted Hilbert curves."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    dense_rank,
    desc,
    hypot,
    lit,
    md5,
    size,
    unhex,
)

from careloop.llm.arrays import (
    flatten_lists,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from careloop.llm.execution import bounded_sample, settle
from careloop.llm.hilbert import Curves
from careloop.operators.keyed import salted_join
from careloop.session import get_task_count

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_SCORES_PER_BATCH = 2**18


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    curves: int = 16,
    recall: float = 0.96,
    sample_rows: int = 16_384,
    sample_queries: int = 256,
    page_rows: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product: query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every row is mapped onto each curve, the curves
    are range-partitioned into pages, and each query is scored against the rows in a window around its
    position. The top candidates from all windows are merged and ranked by exact score, with ties broken
    by the smaller id.

    The curves are fitted on at most ``sample_rows`` rows. The window is the narrowest that reaches
    ``recall`` against brute-force search on at most ``sample_queries`` queries. It is narrow for clustered
    vectors and wide for unstructured ones, which therefore increase runtime rather than reduce recall.

    A query never matches the row with its own id. Rows with a null id are dropped, as are vectors that
    are null, all zero, or contain a null or non-finite component. Duplicate ids are resolved by keeping
    the greatest vector. Short vectors are zero-padded, and other columns are ignored.
    """
    vectors_df = settle(_select_valid_vectors(vectors))
    queries_df = settle(
        _select_valid_vectors(queries).withColumn(
            "question", unhex(md5(col("vector").cast("string")))
        )
    )
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    row_count, width, max_norm = vectors_df.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    # Deduplicate the query vectors, and fetch one extra candidate to allow for the self-match.
    distinct_queries_df = queries_df.select("question", "vector").distinct()
    n_candidates = k + 1
    probes = bounded_sample(distinct_queries_df, sample_queries, "question").toArrow()
    if not row_count or not len(probes):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    sample = bounded_sample(vectors_df, sample_rows, "vec_id").toArrow()
    fitted_curves = Curves.fit(
        sample["vec_id"].to_numpy(), _to_matrix(sample, width), max_norm, curves, seed
    )
    radius = max(
        _calibrate_radius(
            recall, fitted_curves, vectors_df, _to_matrix(probes, width), n_candidates
        ),
        n_candidates + 1,
    )
    pages = _CurvePages(
        fitted_curves,
        width,
        radius,
        rows_per_position=row_count / len(sample),
        page_rows=page_rows,
    )

    position_schema = "curve int, page long, position long"
    candidates_df = (
        vectors_df.mapInArrow(
            pages.place_rows, f"{vectors_df.schema.toDDL()}, {position_schema}"
        )
        .unionByName(
            distinct_queries_df.mapInArrow(
                pages.place_queries,
                f"{distinct_queries_df.schema.toDDL()}, {position_schema}",
            ),
            True,
        )
        .withColumn("asks", col("question").isNotNull().cast("byte"))
        .repartitionByRange(get_task_count(vectors_df.sparkSession), "curve", "page")
        .sortWithinPartitions("curve", "page", "asks", "position")
        .mapInArrow(
            partial(pages.search, n_candidates),
            "question binary, vec_id long, score double",
        )
    )
    top_candidates_df = _top_k_per_query(
        candidates_df, "question", n_candidates
    ).distinct()
    query_ids_df = queries_df.selectExpr("vec_id AS query_id", "question")
    neighbours_df = salted_join(
        query_ids_df, top_candidates_df, ["question"], "inner", by="query_id"
    ).where("vec_id <> query_id")
    return _top_k_per_query(neighbours_df, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _CurvePages:
    """Curves partitioned into pages of about ``page_rows`` rows. Each task buffers one page at a time."""

    curves: Curves
    width: int
    radius: int
    rows_per_position: float
    page_rows: int

    def place_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each row once per curve. Positions with too many rows for one page are split across pages by id."""
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for curve, positions in enumerate(
                self.curves.place_rows(ids, _to_matrix(batch, self.width))
            ):
                yield _with_curve_position(
                    batch,
                    curve,
                    self._page(positions + ids % 65_521 / 65_521),
                    positions,
                )

    def place_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every page that overlaps one of its windows."""
        max_position = len(self.curves.milestones[0])
        for batch in batches:
            for curve, positions in enumerate(
                self.curves.place_queries(_to_matrix(batch, self.width))
            ):
                first_pages = self._page(np.maximum(positions - self.radius, 0))
                page_counts = (
                    self._page(np.minimum(positions + self.radius, max_position) + 1)
                    - first_pages
                    + 1
                )
                for chunk in slice_by_weight(page_counts, self.page_rows):
                    query_idx = counts_to_group_ids(page_counts[chunk]) + chunk.start
                    yield _with_curve_position(
                        batch.take(query_idx),
                        curve,
                        concat_ranges(first_pages[chunk], page_counts[chunk]),
                        positions[query_idx],
                    )

    def search(
        self, k: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer each page's rows, then score its queries against them batch by batch."""
        current_page, page_batches = None, []
        for batch in batches:
            curve, page, is_query = (
                batch[name].to_numpy() for name in ("curve", "page", "asks")
            )
            for start, end in pairwise(run_offsets(curve, page, is_query)):
                if (curve[start], page[start]) != current_page:
                    current_page = (curve[start], page[start])
                    page_batches = []
                if not is_query[start]:
                    page_batches.append(batch[start:end])
                elif page_batches:
                    yield from self._search_page(
                        pa.Table.from_batches(page_batches), batch[start:end], k
                    )

    def _search_page(
        self, page: pa.Table, queries: pa.RecordBatch, k: int
    ) -> Iterator[pa.RecordBatch]:
        ids = page["vec_id"].to_numpy()
        positions = page["position"].to_numpy()
        vectors = _to_matrix(page, self.width)
        for chunk in slice_by_weight(
            np.full(len(queries), len(page)), _MAX_SCORES_PER_BATCH
        ):
            query_batch = queries[chunk]
            centres = query_batch["position"].to_numpy()
            row_slice = slice(
                *np.searchsorted(
                    positions, [centres[0] - self.radius, centres[-1] + self.radius + 1]
                )
            )
            in_window = np.abs(centres[:, None] - positions[row_slice]) <= self.radius
            if in_window.any():
                query_idx, row_idx, scores = _local_top_k(
                    _to_matrix(query_batch, self.width),
                    vectors[row_slice],
                    ids[row_slice],
                    k,
                    in_window,
                )
                yield pa.record_batch(
                    {
                        "question": query_batch["question"].take(query_idx),
                        "vec_id": ids[row_slice][row_idx],
                        "score": scores,
                    }
                )

    def _page(self, positions: np.ndarray) -> np.ndarray:
        return (positions * self.rows_per_position // self.page_rows).astype(np.int64)


def _calibrate_radius(
    recall: float, curves: Curves, vectors_df: DataFrame, probes: np.ndarray, k: int
) -> int:
    """Find the window radius that reaches the target recall on the probe queries, using one full scan."""
    centres = curves.place_queries(probes)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch, probes.shape[1])
            probe_idx, row_idx, scores = _local_top_k(probes, vectors, ids, k)
            gaps = np.abs(
                curves.place_rows(ids[row_idx], vectors[row_idx])
                - centres[:, probe_idx]
            ).min(axis=0)
            yield pa.record_batch(
                {
                    "probe": probe_idx,
                    "vec_id": ids[row_idx],
                    "score": scores,
                    "gap": gaps,
                }
            )

    ground_truth_df = _top_k_per_query(
        vectors_df.mapInArrow(
            score_batches, "probe long, vec_id long, score double, gap long"
        ),
        "probe",
        k,
    )
    # Adjust for the probe's self-match, which is usually in the top k and is always found.
    quantile = 1 - (1 - recall) * (k - 1) / k
    return int(
        np.quantile(
            [row.gap for row in ground_truth_df.select("gap").collect()],
            quantile,
            method="higher",
        )
    )


def _local_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
    mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` rows where ``mask`` is true, as query indices, row indices and scores.

    Rounding error in a matrix product varies by position, so the product is only used to select
    candidates. Their scores are then summed in component order, so equal vectors tie exactly in any task.
    """
    approx_scores = np.where(mask, queries @ vectors.T, -np.inf)
    cutoff_idx = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, row_idx = np.nonzero(
        ~(
            approx_scores
            < (np.partition(approx_scores, cutoff_idx)[:, cutoff_idx] - tolerance)[
                :, None
            ]
        )
        & mask
    )
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T, vectors.T, strict=True):
        scores += query_component[query_idx] * vector_component[row_idx]
    top_idx = np.lexsort((ids[row_idx], -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    return query_idx[top_idx], row_idx[top_idx], scores[top_idx]


def _top_k_per_query(scored_df: DataFrame, query_col: str, k: int) -> DataFrame:
    """Return each query's top ``k`` rows with their rank. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    return scored_df.withColumn("rank", dense_rank().over(rank_window)).where(
        col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    return (
        df.select(
            col("vec_id").cast("long"), col("embedding").cast(dtype).alias("vector")
        )
        .where(
            "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert the vector column to a float64 matrix, zero-padded or truncated to the index width."""
    values, offsets = flatten_lists(rows["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(rows), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _with_curve_position(
    batch: pa.RecordBatch, curve: int, pages: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    columns = [*batch.columns, np.full(len(batch), curve, np.int32), pages, positions]
    return pa.record_batch(columns, [*batch.column_names, "curve", "page", "position"])
