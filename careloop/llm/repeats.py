"""Removing lines, paragraphs and long passages that occur earlier in the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from careloop.llm.arrays import (
    find_tokens,
    flat_bytes,
    hash_spans,
    hash_windows,
    is_space,
    opens_run,
    owners,
    ranges,
    run_offsets,
)
from careloop.llm.execution import map_texts, settle, text_or_empty, text_portions

_LINE_BREAKS = {"line": 1, "paragraph": 2}
_UNITS = "digest long, local_rank int, rank long, version long, first int, words int"
_CUT = "struct<text: string, removed: array<struct<start: long, end: long>>>"
_CUT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeats(
    documents: DataFrame,
    *,
    unit: str = "line",
    passage_words: int | None = 50,
    margin_words: int = 8,
    rank_by: str = "doc_id",
) -> DataFrame:
    """Keep the first occurrence of every ``line`` or ``paragraph`` in the corpus, and cut out all others.

    Returns all rows and columns, with the shortened ``text`` and with ``removed``: the spans that were
    cut, in code points of the original, end exclusive. It replaces any column of that name.

    Units are compared by a 64-bit digest of their words, whatever their case and spacing. One word is
    enough for a unit; a blank line is none. Occurrences rank by the integer column ``rank_by``, nulls
    last, then by a hash of id and text, then by their place in the text. Rows that agree in rank, id
    and text are one document and get one result. Null and empty texts stay as they are.

    A passage pasted into the middle of a line changes that line's digest. So some windows of words are
    units too, chosen by their content (winnowing) such that every repeated passage of ``passage_words``
    or more is cut, but for at most ``margin_words`` at either end. ``passage_words=None`` turns this off.

    Only digests are grouped, and each batch first reduces a frequent digest to one contender, so a
    line in every document is no hot key. The texts are shuffled at most once.
    """
    if unit not in _LINE_BREAKS:
        raise ValueError(f"unit must be one of {list(_LINE_BREAKS)}, not {unit!r}")
    if passage_words is not None and not 0 <= 2 * margin_words < passage_words:
        raise ValueError("the two margins must be shorter than the passage")
    keyed = documents.select(
        coalesce(col(rank_by).cast("long"), lit(2**63 - 1)).alias("rank"),
        xxhash64("doc_id", "text").alias("version"),
        struct("*").alias("row"),
    )
    finder = _UnitFinder(_LINE_BREAKS[unit], passage_words, margin_words)
    texts = keyed.select("rank", "version", text_or_empty("row.text").alias("text"))
    units = texts.mapInArrow(finder.contenders, _UNITS)
    earliest_first = Window.partitionBy("digest", "local_rank").orderBy(
        "rank", "version", "first"
    )
    repeats = settle(
        units.withColumn("global_rank", F.rank().over(earliest_first))
        .where("local_rank > 1 OR global_rank > 1")
        .groupBy("rank", "version")
        .agg(
            expr(
                "flatten(sort_array(collect_set(array(first, first + words)))) AS repeats"
            )
        )
    )
    cut = keyed.join(repeats, ["rank", "version"], "left").select(
        "row", map_texts(lambda: _cut_texts, _CUT, "row.text", "repeats").alias("cut")
    )
    columns = {
        name: col("row")[name]
        for name in documents.columns
        if name.lower() != "removed"
    }
    columns |= {
        "text": when(col("row.text").isNotNull(), col("cut.text")),
        "removed": col("cut.removed"),
    }
    return cut.select(*(column.alias(name) for name, column in columns.items()))


@dataclass(frozen=True)
class _UnitFinder:
    """Finds the units of texts. A unit is a run of words, given by its first word's number and its length."""

    line_breaks: int
    passage_words: int | None
    margin_words: int

    def contenders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The units of each batch, ranked among the batch's units with the same digest."""
        for batch in batches:
            found = [self._units(batch[rows]) for rows in text_portions(batch["text"])]
            units = np.concatenate([np.empty((5, 0), np.int64), *found], axis=1)
            units = units[:, np.lexsort(units[3::-1])]
            digest, rank, version, first, words = units[:, opens_run(*units)]
            local_rank = ranges(1, np.diff(run_offsets(digest))).astype(np.int32)
            columns = [
                digest,
                local_rank,
                rank,
                version,
                first.astype(np.int32),
                words.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, ["digest", "local_rank", "rank", "version", "first", "words"]
            )

    def _units(self, batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = flat_bytes(pc.utf8_lower(batch["text"]))
        starts, ends, first_word = find_tokens(~is_space(data), offsets)
        words = hash_spans(data, starts, ends)
        rows = owners(np.diff(first_word))
        line_breaks = np.flatnonzero(data == ord("\n"))
        breaks_before = np.bincount(
            np.searchsorted(starts, line_breaks), minlength=len(words) + 1
        )
        bounds = np.union1d(
            np.flatnonzero(breaks_before >= self.line_breaks), first_word
        )
        first, counts = bounds[:-1], np.diff(bounds)
        digests = hash_spans(words.view(np.uint8), 8 * first, 8 * (first + counts))
        if self.passage_words is not None:
            both = zip(
                (digests, first, counts), self._windows(words, first_word), strict=True
            )
            digests, first, counts = map(np.concatenate, both)
        row = rows[first]
        rank = batch["rank"].to_numpy()[row]
        version = batch["version"].to_numpy()[row]
        return np.stack(
            [digests.view(np.int64), rank, version, first - first_word[row], counts]
        )

    def _windows(
        self, words: np.ndarray, first_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the windows inside each possible passage the one with the lowest digest, and a text's first and last."""
        width = self.passage_words - self.margin_words
        digests = hash_windows(words, np.arange(len(words) - width + 1), width)
        passage_counts = np.maximum(np.diff(first_word) - self.passage_words + 1, 0)
        chosen = np.zeros(len(digests), bool)
        if passage_counts.any():
            passages = ranges(first_word[:-1], passage_counts)
            chosen[
                passages
                + sliding_window_view(digests, self.margin_words + 1).argmin(axis=1)[
                    passages
                ]
            ] = True
            chosen[first_word[:-1][passage_counts > 0]] = chosen[
                first_word[1:][passage_counts > 0] - width
            ] = True
        first = np.flatnonzero(chosen)
        return digests[first], first, np.full(len(first), width)


def _cut_texts(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), repeats.to_pylist(), strict=True)
    return pa.array(
        [_cut(text, bounds) if bounds else (text, []) for text, bounds in pairs],
        _CUT_TYPE,
    )


def _cut(text: str, bounds: list[int]) -> tuple[str, list[tuple[int, int]]]:
    """Remove sorted, possibly overlapping runs of words. Of the two gaps around a run, the stronger break stays."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts, ends, _ = find_tokens(~is_space(code_points), np.array([0, len(text)]))
    firsts = np.array(bounds[::2])
    reached = np.maximum.accumulate(bounds[1::2])
    apart = firsts[1:] > reached[:-1]
    spans = []
    for first, after in zip(
        firsts[np.append(True, apart)], reached[np.append(apart, True)], strict=True
    ):
        start, end = int(starts[first]), int(ends[after - 1])
        gap_start = int(ends[first - 1]) if first else 0
        gap_end = int(starts[after]) if after < len(starts) else len(text)
        if not first or after == len(starts):
            spans.append((gap_start, gap_end))
        elif text.count("\n", end, gap_end) >= text.count("\n", gap_start, start):
            spans.append((gap_start, end))
        else:
            spans.append((start, gap_end))
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
        ),
        spans,
    )
