"""PII detection and redaction using regex patterns and a trained tagger."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from holdfast.llm.tagger import ShapeTagger, Span
from holdfast.llm.text import map_texts

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "learned": pa.bool_(),
}
_TAG_BATCH_BYTES = 2**20


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Regex and validator for each PII kind. (*SKIP) does not affect the matches: it only prevents the
# search from restarting inside a run that just failed, which would take quadratic time.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9]([ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def fit_tagger(examples: DataFrame, max_examples: int = 5_000) -> ShapeTagger:
    """Train a tagger on up to ``max_examples`` short texts, sampled deterministically by hash.

    ``examples`` must have ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``)
    structs. Rows with a null in either column are ignored.
    """
    rows = examples.select("text", "spans").dropna()
    rows = rows.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans] for row in rows
    ]
    return ShapeTagger.fit([row.text for row in rows], spans)


def find_pii_spans(text: Column | str, tagger: ShapeTagger) -> Column:
    """Return the full text's PII spans as (``kind``, ``start``, ``end``, ``learned``) structs.

    Includes the leftmost matches that pass validation for each of the ``PATTERN_KINDS``, plus any
    tagger spans not contained in one of those matches. Offsets are in code points. Spans are sorted
    by start, then by kind with tagger spans last. Null or empty text yields an empty array.
    """
    return map_texts(
        partial(_find_spans_batch, tagger), text, _SPANS_SCHEMA, _TAG_BATCH_BYTES
    )


def redact(text: Column | str, tagger: ShapeTagger) -> Column:
    """Replace each span from :func:`find_pii_spans` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Nulls are preserved.
    """
    redacted = map_texts(
        partial(_redact_batch, tagger), text, "string", _TAG_BATCH_BYTES
    )
    return when(isnotnull(text), redacted)


def _find_pattern_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _detect_spans(
    tagger: ShapeTagger, batch: pa.Array
) -> Iterator[tuple[str, list[tuple]]]:
    texts = batch.to_pylist()
    candidate_mask = pc.match_substring_regex(batch, "[0-9@]").to_pylist()
    for text, is_candidate, tagger_spans in zip(
        texts, candidate_mask, tagger.tag(texts)
    ):
        pattern_spans = (
            [(*span, False) for span in _find_pattern_spans(text)]
            if is_candidate
            else []
        )
        sorted_spans = sorted(
            pattern_spans + [(*span, True) for span in tagger_spans],
            key=lambda span: span[1],
        )
        spans, max_pattern_end = [], 0
        for kind, start, end, learned in sorted_spans:
            if not learned:
                max_pattern_end = max(max_pattern_end, end)
            if not learned or end > max_pattern_end:
                spans.append((kind, start, end, learned))
        yield text, spans


def _find_spans_batch(tagger: ShapeTagger, batch: pa.Array) -> pa.Array:
    return pa.array(
        [spans for _, spans in _detect_spans(tagger, batch)],
        pa.list_(pa.struct(_SPAN_FIELDS)),
    )


def _redact_batch(tagger: ShapeTagger, batch: pa.Array) -> pa.Array:
    redacted = []
    for text, spans in _detect_spans(tagger, batch):
        segments, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                segments += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted.append("".join([*segments, text[cursor:]]))
    return pa.array(redacted, pa.string())
