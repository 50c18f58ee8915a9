"""Candidate PII span generation and span-level feature extraction."""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

from careloop.llm.pii.patterns import (
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
    find_pattern_spans,
)

MAX_TOKENS = 9
MAX_CHARS = 4096

# Cue phrases that may precede a name or secret, and the spelled-out separators in obfuscated email addresses.
_CUE_PATTERN = r"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Dear|[Nn]ame is|Name:)|(?i:passw(?:or)?d|secret|token|api.?key|bearer)"
_OBFUSCATED_EMAIL_PATTERN = r"[\[(](?:at|dot)[\])]| dot "
# Markers that flag a token regardless of context: a digit, an at sign, a well-known access key prefix,
# or the mixed case or length typical of an opaque key.
_MARKER_PATTERN = r"[0-9@]|AKIA|ghp_|xox[abp]-|[a-z][A-Z]|[A-Za-z_+/-]{16}"
# Two consecutive capitalized words. Capitals are enumerated because Python and Arrow share no Unicode uppercase class.
_CAPITALS = "".join(filter(str.isupper, map(chr, range(2**16))))
_CAPITALIZED_RUN_PATTERN = rf"[{_CAPITALS}](?:[^\s\xa0{_CAPITALS}]*[^\s\xa0.,{_CAPITALS}])?[ \t\xa0]+[{_CAPITALS}]"
_TRIGGER_PATTERN = rf"{_MARKER_PATTERN}|{_CUE_PATTERN}|{_OBFUSCATED_EMAIL_PATTERN}|{_CAPITALIZED_RUN_PATTERN}"

_CUE = re.compile(_CUE_PATTERN, re.ASCII)
_SPELLED_SIGN = re.compile(_OBFUSCATED_EMAIL_PATTERN)
_TOKEN_PATTERN = re.compile(
    r"[A-Za-z_]{3,}+(?=:(?![0-9a-f]{0,4}:))|[\w@+/-]++(?:[.:!#$%&*]++[\w@+/-]++)*|[.:!#$%&*]+|\S"
)
_COMPILED_MARKER_PATTERN = re.compile(_MARKER_PATTERN)
_API_KEY_PATTERN = re.compile(r"(?:AKIA|ghp_|xox[abp]-|sk-)[A-Za-z0-9-]{16,}")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_SHAPE_TABLE = str.maketrans(
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "a" * 26 + "A" * 26 + "9" * 10,
)


class Candidate(NamedTuple):
    """A token span with code point offsets and one value per feature template."""

    start: int
    end: int
    features: list[str]


def trigger(shapes: frozenset[str]) -> str:
    """Return a prefilter regex that matches every line containing a candidate or a fixed-pattern match.

    If ``shapes`` is non-empty, it matches any non-blank line.
    """
    return r"\S" if shapes else _TRIGGER_PATTERN


def iter_candidates_by_line(
    text: str, shapes: frozenset[str] = frozenset()
) -> Iterator[Iterator[Candidate]]:
    """Yield the candidates for each line that passes the prefilter. Entities never cross line breaks."""
    search = re.compile(trigger(shapes), re.ASCII).search
    line_end = 0
    while match := search(text, line_end):
        line_start = text.rfind("\n", 0, match.start()) + 1
        line_end = text.find("\n", match.end()) + 1 or len(text)
        yield _generate_candidates(text, line_start, line_end, shapes)


def find_missing_shapes(text: str, spans: Iterable[Span]) -> Iterator[str]:
    """Yield the extra word shapes that must be flagged for these spans to be candidates, such as ``Aa`` for Jane."""
    for span in spans:
        start = text.rfind("\n", 0, span.start) + 1
        end = text.find("\n", span.start) + 1 or len(text)
        tokens, flagged = _tokenize_and_flag(text, start, end, frozenset())
        token_indices = [
            i
            for i, token in enumerate(tokens)
            if span.start <= token.start() < span.end
        ]
        if token_indices and (
            tokens[token_indices[0]].start(),
            tokens[token_indices[-1]].end(),
        ) == (span.start, span.end):
            has_flagged_token = any(flagged[i] for i in token_indices)
            for i in (token_indices[0], token_indices[-1]):
                word = tokens[i][0]
                if not (
                    has_flagged_token
                    and (flagged[i] or word[0].isupper() or word == "(")
                ):
                    yield _word_shape(word)


def _tokenize_and_flag(
    text: str, start: int, end: int, shapes: frozenset[str]
) -> tuple[list[re.Match], list[bool]]:
    """Tokenize a line and flag possible PII tokens by marker, word shape or context."""
    tokens = list(_TOKEN_PATTERN.finditer(text, start, end))
    words = [token[0] for token in tokens]
    flagged = [
        bool(
            _COMPILED_MARKER_PATTERN.search(word)
            or shapes
            and _word_shape(word) in shapes
        )
        for word in words
    ]
    cue_ends = {cue.end() for cue in _CUE.finditer(text, start, end)}
    separator_starts = {
        separator.start() + 1 for separator in _SPELLED_SIGN.finditer(text, start, end)
    }
    for i, token in enumerate(tokens):
        if i and words[i][0].isupper() and words[i - 1][0].isupper():
            flagged[i - 1] = flagged[i] = True
        cue_window = range(i + 1, i + 5) if token.end() in cue_ends else ()
        separator_window = (
            range(i - 3, i + 3) if token.start() in separator_starts else ()
        )
        for j in cue_window or separator_window:
            if 0 <= j < len(words) and words[j][0].isalnum():
                flagged[j] = True
    return tokens, flagged


def _generate_candidates(
    text: str, start: int, end: int, shapes: frozenset[str]
) -> Iterator[Candidate]:
    """Yield the token spans within the length limits that contain a flagged token.

    Both boundary tokens must be flagged or capitalized, except that a span may also start with ``(``.
    """
    tokens, flagged = _tokenize_and_flag(text, start, end, shapes)
    words = tuple(token[0] for token in tokens)
    is_boundary = [
        is_flagged or word[0].isupper()
        for is_flagged, word in zip(flagged, words, strict=True)
    ]
    extract_features = lru_cache(1024)(_features)
    for first in range(len(tokens)):
        if (is_boundary[first] or words[first] == "(") and any(
            flagged[first : first + MAX_TOKENS]
        ):
            for last in range(first, min(first + MAX_TOKENS, len(tokens))):
                start = tokens[first].start()
                end = tokens[last].end()
                if (
                    is_boundary[last]
                    and any(flagged[first : last + 1])
                    and end - start <= MAX_CHARS
                ):
                    context = (
                        words[max(first - 5, 0) : first],
                        words[first : last + 1],
                        words[last + 1 : last + 2],
                    )
                    yield Candidate(
                        start, end, extract_features(text[start:end], *context)
                    )


def _features(
    span: str, before: tuple[str, ...], inside: tuple[str, ...], after: tuple[str, ...]
) -> list[str]:
    digits = extract_digits(span)
    compact = span.replace(" ", "")
    pattern = _pattern(span)[:40]
    shape = _word_shape(span)[:24]
    token_shapes = " ".join(_word_shape(word)[:3] for word in inside)
    left_context = ["^", "^", *(word.lower() for word in before)]
    cues = [
        "^",
        "^",
        *(
            word.rpartition("_")[2]
            for word in left_context
            if word[0].isalpha() and word not in ("is", "on", "at", "no")
        ),
    ]
    right_shape = _word_shape(after[0])[:3] if after else "$"
    char_classes = "".join(sorted(set(_word_shape(span)) & set("aA9 @:")))
    is_iban_like = compact.isascii() and compact.isalnum() and 15 <= len(compact) <= 34
    feature_values = {
        "bias": "",
        "pattern": pattern,
        "shape": shape,
        "outline": token_shapes,
        "classes and length": (char_classes, min(len(span) // 4, 10)),
        "digits and tokens": (min(len(digits), 20), len(inside)),
        "plain words": min(
            sum(
                word.isalpha() and word.islower() and word not in ("at", "dot")
                for word in inside
            ),
            4,
        ),
        "spelled signs": [word for word in inside if word in ("at", "dot")],
        "prefix": span[:4],
        "known key": bool(_API_KEY_PATTERN.fullmatch(span)),
        "last word": inside[-1].lower(),
        "fixed pattern": [
            (match.kind, match.start == 0, match.end == len(span))
            for match in find_pattern_spans(span)
        ][:2],
        "luhn": 13 <= len(digits) <= 19
        and (len(digits), char_classes, passes_luhn(digits)),
        "iban": is_iban_like
        and pattern.startswith("AA99")
        and iban_remainder(compact) == 1,
        "colons": min(span.count(":"), 4) if len(inside) == 1 else -1,
        "left": left_context[-1],
        "two left": (left_context[-2], left_context[-1]),
        "cue": cues[-1],
        "two cues": (cues[-2], cues[-1]),
        "cue and classes": (cues[-1], char_classes),
        "left shape": (
            _word_shape(before[-1])[:3] if before else "^",
            _word_shape(inside[0])[:3],
        ),
        "right shape": (_word_shape(inside[-1])[:3], right_shape),
    }
    return [f"{template}={value}" for template, value in feature_values.items()]


def _pattern(text: str) -> str:
    """Map lowercase letters to ``a``, uppercase letters to ``A`` and digits to ``9``."""
    pattern = text.translate(_SHAPE_TABLE)
    return (
        pattern
        if pattern.isascii()
        else "".join("A" if c.isupper() else "a" if c.isalpha() else c for c in pattern)
    )


def _word_shape(text: str) -> str:
    return _REPEATED_CHAR_PATTERN.sub(r"\1", _pattern(text))
