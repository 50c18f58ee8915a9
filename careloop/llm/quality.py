"""An NBSVM quality classifier: a linear SVM on n-gram indicators scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012). The solver follows Hsieh
et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64

from careloop.functions import ColumnOrName
from careloop.llm.arrays import (
    GOLDEN_RATIO_64,
    find_tokens,
    flatten_bytes,
    flatten_lists,
    hash_spans,
    hash_windows,
    to_list_array,
    mix64,
    is_run_start,
    counts_to_group_ids,
    concat_ranges,
)
from careloop.llm.execution import bounded_sample, map_texts, settle
from careloop.sources.scratch import scratch_scope

_FEATURE_BITS = 20
_TOKEN_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (3, 6)
# Maps a margin of 1, where the hinge loss reaches zero, to a score of 0.95.
_SCORE_SLOPE = 3.0
_TOLERANCE = 0.05


def _byte_kind(byte: int) -> int:
    """Classify a byte as whitespace (0), letter or non-ASCII (1), digit (2) or symbol (3)."""
    char = bytes([byte])
    return (
        0
        if char.isspace()
        else 1 if char.isalpha() or byte >= 0x80 else 2 if char.isdigit() else 3
    )


_BYTE_KINDS = np.array([_byte_kind(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with a log-count ratio and weight per hashed n-gram, plus a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Score the quality of the full text from 0 (bad) to 1 (good), with the decision boundary at 0.5.

        Empty texts are scored from the bias alone.
        """
        return map_texts(lambda: self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features, offsets = _extract_ngram_features(texts)
        row_ids = counts_to_group_ids(np.diff(offsets))
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_ids, values**2, len(texts)))
        margins = np.bincount(
            row_ids, values * self.weights[features], len(texts)
        ) / np.maximum(norms, 1e-12)
        return pa.array(0.5 + 0.5 * np.tanh(_SCORE_SLOPE / 2 * (margins + self.bias)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_indicators: int = 16_000_000,
    cost: float = 10.0,
    smoothing: float = 1.0,
    max_passes: int = 30,
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (1 is good, 0 is bad) from the full document text.

    Training uses a sample of at most ``max_examples`` labels, or fewer if their texts total more than
    ``max_indicators`` n-grams. Only the sampled labels are broadcast, and no text is shuffled.

    Null ids, other label values and documents with conflicting labels are ignored. Rows are deduplicated.
    With only one class, every text is assigned that class; with no labels, every score is 0.5.
    """
    consistent_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
    )
    sampled_labels = broadcast(
        bounded_sample(consistent_labels, max_examples, "doc_id")
    )
    features = map_texts(lambda: _extract_feature_lists, "array<int>", "text").alias(
        "features"
    )
    labelled_documents = documents.select("doc_id", "text").join(
        sampled_labels, "doc_id"
    )
    with scratch_scope(documents.sparkSession):
        examples = settle(
            labelled_documents.select(
                xxhash64("doc_id").alias("lot"), "quality", features
            )
            .groupBy("lot", "quality")
            .agg(F.max("features").alias("features"))
            .withColumn("size", size("features"))
        )
        # One narrow row per sampled label, so the unpartitioned window and the broadcast are bounded in size.
        running_totals = examples.selectExpr(
            "lot", "sum(size) OVER (ORDER BY lot) AS total"
        )
        within_budget = running_totals.where(col("total") <= max_indicators)
        sample = examples.join(broadcast(within_budget), "lot", "left_semi").toArrow()

    rows = [
        row
        for chunk in sample["features"].chunks
        for row in _split_by_offsets(*flatten_lists(chunk))
    ]
    order = np.argsort(sample["lot"].to_numpy())
    rows, targets = [rows[i] for i in order], 2 * sample["quality"].to_numpy()[
        order
    ] - 1
    ratios = log_count_ratios(rows, targets, smoothing)
    weights, bias = dual_coordinate_descent(rows, targets, ratios, cost, max_passes)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def keep_good_documents(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents that score at least ``min_score``, preserving all columns."""
    return documents.where(model.score("text") >= min_score)


def log_count_ratios(
    rows: list[np.ndarray], targets: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of positive to negative examples, or 0 for unseen features."""
    counts = np.zeros((2, 2**_FEATURE_BITS))
    for features, target in zip(rows, targets, strict=True):
        counts[int(target > 0), features] += 1
    ratios = np.zeros(counts.shape[1])
    seen = counts.any(axis=0)
    if counts.any(axis=1).all():
        negative_counts, positive_counts = counts[:, seen] + smoothing
        ratios[seen] = np.log(positive_counts / positive_counts.sum()) - np.log(
            negative_counts / negative_counts.sum()
        )
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_passes: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``|w|^2 / 2 + cost * hinge loss`` on L2-normalized examples."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active_set = all_indices = range(len(rows))
    for _ in range(max_passes):
        max_violation, next_active_set = 0.0, []
        for i in rng.permutation(active_set):
            features = rows[i].astype(np.intp)
            values = ratios[features]
            values /= max(np.sqrt(values @ values), 1e-12)
            gradient = targets[i] * (weights[features] @ values + bias) - 1
            curvature = values @ values + 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * targets[i] * values
                bias += step * targets[i]
                max_violation = max(max_violation, abs(step) * curvature)
            if duals[i] or gradient < _TOLERANCE:
                next_active_set.append(i)
        # Shrinking heuristic: skip examples well beyond the margin until the active set converges, then recheck them.
        if max_violation < _TOLERANCE and len(active_set) == len(rows):
            break
        active_set = all_indices if max_violation < _TOLERANCE else next_active_set
    return weights, float(bias)


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, along with their row offsets.

    Both token and token-shape n-grams are included. A shape encodes a token's character class, whether it
    ends in an uppercase letter and whether it repeats the previous token, so it generalizes to unseen words.
    """
    data, offsets = flatten_bytes(texts)
    kinds = _BYTE_KINDS[data]
    starts, ends, token_offsets = find_tokens(kinds, offsets)
    tokens = hash_spans(data, starts, ends)
    token_counts = np.diff(token_offsets)
    row_ids = counts_to_group_ids(token_counts)
    last_bytes = data[ends - 1]
    shapes = (
        kinds[starts]
        + 4 * ((last_bytes >= ord("A")) & (last_bytes <= ord("Z")))
        + 8 * is_run_start(tokens, row_ids)
    )

    keys = []
    for sequence, ngram_sizes in (
        (tokens, _TOKEN_NGRAM_SIZES),
        (mix64(shapes.astype(np.uint64) * GOLDEN_RATIO_64), _SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            ngram_starts = concat_ranges(
                token_offsets[:-1], np.maximum(token_counts - ngram_size + 1, 0)
            )
            features = hash_windows(sequence, ngram_starts, ngram_size) >> (
                64 - _FEATURE_BITS
            )
            keys.append(
                row_ids[ngram_starts] << _FEATURE_BITS | features.view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[is_run_start(keys)]
    return keys & (2**_FEATURE_BITS - 1), np.searchsorted(
        keys, np.arange(len(offsets)) << _FEATURE_BITS
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, offsets = _extract_ngram_features(texts)
    return to_list_array(features.astype(np.int32), offsets)


def _split_by_offsets(items: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [items[start:end] for start, end in pairwise(offsets)]
