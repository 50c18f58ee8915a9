"""Training the span model, and applying it together with the fixed patterns as column expressions."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from careloop.functions import ColumnOrName
from careloop.llm.execution import bounded_sample, map_texts
from careloop.llm.pii.candidates import (
    Candidate,
    candidate_lines,
    missing_shapes,
    trigger,
)
from careloop.llm.pii.examples import made_up_examples
from careloop.llm.pii.patterns import PATTERN_KINDS, Span, pattern_spans
from careloop.llm.pii.semi_markov import Lattice, Weights

KINDS = (
    "mailbox",
    "network_address",
    "account",
    "telephone",
    "national_id",
    "secret",
    "person",
    "street",
    "birth_date",
)

_SPANS = "array<struct<kind: string, start: long, end: long>>"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_CANDIDATES_AT_ONCE = 4096


@dataclass(frozen=True)
class PersonalDataModel:
    """The model's kinds, the row of each known feature, and the weights. Row 0 stands for unknown features.

    ``shapes`` are those of the tokens that it scores wherever they stand, because its examples had such spans.
    """

    kinds: tuple[str, ...]
    feature_rows: dict[str, int]
    weights: Weights
    shapes: frozenset[str] = frozenset()

    def spans(self, text: ColumnOrName = "text") -> Column:
        """The personal data in a whole text, as an array of kind, start and end; empty for a null or empty text.

        Spans come by kind, the patterns' kinds first, and then by start. All matches of the fixed patterns
        are there. The model adds, under its own kinds, every span that none of those covers.
        """
        return map_texts(lambda: self._span_lists, _SPANS, text)

    def mask(self, text: ColumnOrName = "text") -> Column:
        """The text with each span replaced by its kind, such as ``<EMAIL>``. Overlaps merge, and null stays null."""
        return when(
            isnotnull(text), map_texts(lambda: self._masked_texts, "string", text)
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """The spans of each text of an array."""
        found, lines = [[] for _ in texts], []
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, trigger(self.shapes))
        ):
            text = texts[row].as_py()
            found[row] = pattern_spans(text)
            is_covered = np.zeros(len(text), bool)
            for span in found[row]:
                is_covered[span.start : span.end] = True
            contenders = map(self._contenders, candidate_lines(text, self.shapes))
            lines += [(row, is_covered, line) for line in contenders if line]
        if not lines:
            return found

        features = np.array([rows for _, _, line in lines for rows in line.values()])
        labels = iter(
            Lattice([list(line) for _, _, line in lines], features)
            .decode(self.weights)
            .tolist()
        )
        for row, is_covered, line in lines:
            for (start, end), label in zip(line, labels, strict=False):
                if label and not is_covered[start:end].all():
                    found[row].append(Span(self.kinds[label - 1], start, end))
        order = (*PATTERN_KINDS, *self.kinds)
        return [
            sorted(spans, key=lambda span: (order.index(span.kind), span.start))
            for spans in found
        ]

    def _contenders(
        self, line: Iterator[Candidate]
    ) -> dict[tuple[int, int], list[int]]:
        """The feature rows of those candidates that can be on the best path. A long table of numbers has few."""
        kept = {}
        while some := list(islice(line, _CANDIDATES_AT_ONCE)):
            features = [
                [self.feature_rows.get(name, 0) for name in candidate.features]
                for candidate in some
            ]
            kept |= {
                some[n][:2]: features[n]
                for n in np.flatnonzero(self.weights.can_win(np.array(features)))
            }
        return kept

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.find(texts), _SPANS_TYPE)

    def _masked_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(_masked, texts.to_pylist(), self.find(texts)), pa.string())


def fit_personal_data_model(
    examples: DataFrame, kinds: Sequence[str] = KINDS, max_examples: int = 20_000
) -> PersonalDataModel:
    """Learn from a sample of at most ``max_examples`` short passages, each a ``text`` with its true ``spans``.

    Null texts teach nothing, and null spans mean that there are none. Spans of other kinds, and those
    that are not up to nine whole tokens and 4,096 characters of one line, are treated as ordinary text.

    A span needs no digit or cue. Where nothing sets it apart, as with a lone or lower-case name, the
    model scores all tokens of that shape, which takes longer.
    """
    sample = bounded_sample(
        examples.select("text", "spans").where("text IS NOT NULL"), max_examples, "text"
    )
    annotated = (
        (row.text, [Span(**span.asDict()) for span in row.spans or []])
        for row in sample.collect()
    )
    return _fit(annotated, tuple(kinds))


@cache
def default_model() -> PersonalDataModel:
    """A model trained on generated examples of common formats. It is the same in every run."""
    return _fit(made_up_examples(), KINDS)


def _fit(
    examples: Iterable[tuple[str, list[Span]]], kinds: tuple[str, ...]
) -> PersonalDataModel:
    examples = [
        (text, [span for span in spans if span.kind in kinds])
        for text, spans in examples
    ]
    shapes = frozenset(
        shape for text, spans in examples for shape in missing_shapes(text, spans)
    )
    rows, lines, features, labels = {}, [], [], []
    for text, spans in examples:
        truth = {(span.start, span.end): kinds.index(span.kind) + 1 for span in spans}
        for line in filter(None, map(list, candidate_lines(text, shapes))):
            lines.append([(start, end) for start, end, _ in line])
            labels += [truth.get(span, 0) for span in lines[-1]]
            features += [
                [rows.setdefault(name, len(rows) + 1) for name in names]
                for _, _, names in line
            ]
    if not any(labels):
        raise ValueError("the examples hold no span to learn from")
    return PersonalDataModel(
        kinds,
        rows,
        Lattice(lines, np.array(features)).fit(np.array(labels), len(kinds)),
        shapes,
    )


def _masked(text: str, spans: list[Span]) -> str:
    pieces, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= done:
            pieces += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(pieces) + text[done:]
