"""Test PII patterns against a reference implementation and the span model against held-out examples.

All names, numbers and credentials are synthetic test data.
"""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloop.llm.pii import PATTERN_KINDS, default_model, fit_personal_data_model
from careloop.llm.pii.examples import generate_synthetic_examples
from careloop.llm.pii.patterns import find_pattern_spans
from careloop.llm.pii.semi_markov import Lattice, Weights
from careloop.llm.queries import personal_data_spans, read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_text,
    with_clashing_columns,
)


def find_reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(digits):
        return (
            16 <= len(digits) <= 19
            and (sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: is_valid_card(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.-+ (é_1",
                "a",
                "@b.c",
                "256",
                "007",
                ".1.2",
                "4111",
                "4111111111111111",
                "+49",
                "\n",
            ]
        ),
        max_size=25,
    )
)
def test_patterns_match_reference_implementation(parts):
    assert find_pattern_spans("".join(parts)) == find_reference_spans("".join(parts))


def test_very_long_words_and_numbers_are_scanned_in_linear_time():
    assert default_model().find(
        pa.array(["a" * 300_000 + "@", "1" * 300_000 + ".1.1.1", "." * 300_000 + "1"])
    ) == [[], [], []]


def test_detects_phone_number_after_long_numeric_sequence():
    text = "1 22 " * 5_000 + "call (212) 555-0147"
    assert default_model().find(pa.array([text])) == [
        [("telephone", len(text) - 14, len(text))]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_segmentation(seed):
    rng = np.random.default_rng(seed)
    spans = [(0, 1), (0, 2), (1, 2), (1, 4), (2, 3), (3, 4)]
    weights = Weights(rng.normal(size=(6, 2)), rng.normal(size=(3, 3)))
    weights.transitions[0, 0] = 0

    def score_segmentation(labels):
        selected = [
            (span, label, n)
            for n, (span, label) in enumerate(zip(spans, labels, strict=True))
            if label
        ]
        covered = [pos for span, _, _ in selected for pos in range(*span)]
        if len(set(covered)) < len(covered):
            return -np.inf
        path = sorted(
            [(span[0], label) for span, label, _ in selected]
            + [(pos, 0) for pos in range(-1, 4) if pos not in covered]
        )
        transition_score = sum(
            weights.transitions[prev[1], curr[1]] for prev, curr in pairwise(path)
        )
        return transition_score + sum(
            weights.features[n, label - 1] for _, label, n in selected
        )

    best_labels = max(product(range(3), repeat=6), key=score_segmentation)
    assert weights.can_win(np.flatnonzero(best_labels)[:, None]).all()
    assert (
        tuple(Lattice([spans, spans], np.arange(12)[:, None] % 6).decode(weights))
        == best_labels * 2
    )


def test_held_out_precision_and_recall():
    texts, labeled_spans = zip(
        *generate_synthetic_examples(per_source=25, seed=1), strict=True
    )
    predicted = {
        (n, span.start, span.end)
        for n, spans in enumerate(default_model().find(pa.array(texts)))
        for span in spans
    }
    expected = {
        (n, span.start, span.end)
        for n, spans in enumerate(labeled_spans)
        for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_masks_pii_and_preserves_clean_and_edge_case_texts(spark):
    cases = {
        "🙂 Write to jo.doe@mail.example.com or call (212) 555-0147.": "🙂 Write to <EMAIL> or call <TELEPHONE>.",
        "Dr. Ada Quill, born on 1961-04-12, lives at 12 Maple Street now.": (
            "Dr. <PERSON>, born on <BIRTH_DATE>, lives at <STREET> now."
        ),
        'Set token = "0123456789abcdef0123456789abcdef" on 10.0.0.7': 'Set token = "<SECRET>" on <IP>',
        "Pay 4111 1111 1111 1111\nor DE89 3704 0044 0532 0130 00 today": "Pay <CARD>\nor <ACCOUNT> today",
    }
    clean_texts = [
        "Version 3.11 came out in 2022 and costs 19.99.",
        "The secret of a good password is length.",
        "See page 214.",
    ]
    cases |= {
        text: text for text in [*clean_texts, *(text for _, text in EDGE_CASE_ROWS)]
    }
    documents = with_clashing_columns(
        spark.createDataFrame([*enumerate(cases), *EDGE_CASE_ROWS], DOCUMENT_SCHEMA),
        "spans",
    )
    rows = documents.select("text", default_model().mask()).collect()
    assert dict(rows) == cases and len(rows) == len(cases) + len(EDGE_CASE_ROWS)
    assert documents.limit(0).select(default_model().spans()).collect() == []


def test_learns_custom_entity_type(spark):
    rows = [
        (f"ward {n} bed MRN-{n:05d} ok", [("record", 13, 22)]) for n in range(100, 140)
    ] + [(None, None), ("room 7", None)]
    examples = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    model = fit_personal_data_model(examples, ["record"], max_examples=30)
    assert model.find(pa.array(["see MRN-77001 in ward 5"])) == [[("record", 4, 13)]]


@pytest.mark.parametrize("name", ["Jane Smith", "Émile Østby", "Jane", "jane smith"])
def test_learns_names_without_cue_words_or_digits(spark, name):
    apply_case = str.lower if name.islower() else str.title
    train_names = [apply_case(make_text(n, len(name.split()))) for n in range(40)]
    rows = [
        (f"Please contact {person} today", [("person", 15, 15 + len(person))])
        for person in train_names
    ]
    rows += [(f"We read {title} twice", []) for title in train_names]
    examples = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    texts = pa.array([f"Please contact {name} today", f"We read {name} twice"])
    assert fit_personal_data_model(examples, ["person"]).find(texts) == [
        [("person", 15, 15 + len(name))],
        [],
    ]


# These API keys are synthetic test data.
@pytest.mark.parametrize(
    ("before", "key"),
    [
        ("Authorization: Bearer ", "qHvTzLmWxRbNkPsDfGjYcVaE"),
        ("use ", "sk-qHvTzLmWxRbNkPsDfGjYcVaEuIoZnBtK"),
    ],
)
def test_detects_api_key_without_digits(before, key):
    assert default_model().find(pa.array([before + key])) == [
        [("secret", len(before), len(before + key))]
    ]


def test_detects_full_name_without_title():
    assert default_model().find(pa.array(["Please contact Jane Smith"])) == [
        [("person", 15, 25)]
    ]


def test_titles_identifiers_and_long_words_are_not_flagged_as_pii():
    texts = [
        "under the GNU General Public License",
        "then use getElementById on it",
        "its internationalization is due",
    ]
    assert default_model().find(pa.array(texts)) == [[], [], []]


def test_detects_pii_in_sample_documents(spark, data_dir):
    source = str(data_dir / "sf0.01")
    rows = (
        personal_data_spans(spark, source)
        .join(read_table(spark, source, "documents"), "doc_id")
        .collect()
    )
    for row in rows:
        reference_spans, spans = find_reference_spans(row.text), (
            row.spans.split(",") if row.spans else []
        )
        assert spans[: len(reference_spans)] == [
            ":".join(map(str, span)) for span in reference_spans
        ]
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            sum(span[0] == kind for span in reference_spans) for kind in PATTERN_KINDS
        ]
        secret_count = len(
            re.findall('token = "|password=|AKIA', row.text, re.IGNORECASE)
        )
        # The regex reads two adjacent card numbers as one overlong number, so the model has to detect them.
        missed_cards = [
            f"account:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", row.text)
            if find_reference_spans(match[0])
            and ("card", *match.span()) not in reference_spans
        ]
        model_spans = spans[len(reference_spans) :]
        assert model_spans[: len(missed_cards)] == missed_cards
        assert [
            span.partition(":")[0] for span in model_spans[len(missed_cards) :]
        ] == ["secret"] * secret_count


def test_phone_span_excludes_trailing_percent_signs():
    text = "the&&& to%%% of%%% +1 (656) 555-0169%%% and&&& so$$$ on"
    (spans,) = default_model().find(pa.array([text]))
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("phone", "+1 (656) 555-0169")
    ]
