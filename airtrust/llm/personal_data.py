"""Detect and redact personal data (PII) using strict patterns and a semi-Markov conditional random field (CRF).

The patterns match values identifiable by a checksum or fixed format. The CRF handles ambiguous cases such as national
phone formats, spelled-out addresses, credentials and names. Every segment of up to seven tokens, anywhere in the text,
is a candidate and is scored on token, context and segment-level features.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from airtrust.llm.columns import apply_arrow_udf, text_as_utf8, expand_struct
from airtrust.llm.personal_examples import generate_examples
from airtrust.llm.personal_patterns import Span, find_pattern_spans
from airtrust.llm.segment_features import Passage
from airtrust.llm.segment_search import SegmentSearch
from airtrust.llm.semi_crf import Entity, SemiCrf, fit_semi_crf

# Maximum token count per entity kind. Key order breaks ties between spans with the same start.
MAX_TOKENS = {
    "email": 5,
    "ip": 1,
    "card": 5,
    "phone": 5,
    "ssn": 1,
    "iban": 7,
    "secret": 1,
    "name": 3,
    "address": 4,
    "birth_date": 3,
}
_MAX_ENTITY_TOKENS = max(MAX_TOKENS.values())
# Training multiplies probabilities along a sequence, so long sequences are split at tokens outside entities.
_MAX_TRAINING_TOKENS = 40
_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_personal_data(documents: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add ``pattern_spans``, ``personal_spans`` (all spans) and ``redacted_text`` (spans replaced with ``[KIND]``).

    A span is a kind and a code point range, end exclusive. Spans are sorted by start, then kind. All pattern spans are
    kept, and model spans are added unless contained in a pattern span. Overlapping spans are merged for redaction.

    Null text has no spans and stays null. Rows are processed independently, so duplicate rows and null ids have no
    effect, and empty input produces empty output. Texts are never truncated. Output columns overwrite existing columns
    with the same name.
    """
    model = model or built_in_recogniser()
    schema = f"struct<pattern_spans:{_SPANS_SCHEMA},personal_spans:{_SPANS_SCHEMA},redacted_text:string>"
    annotated = expand_struct(
        documents,
        apply_arrow_udf(
            lambda: partial(_detect_and_redact, SegmentSearch(model)),
            schema,
            text_as_utf8(),
        ),
    )
    return annotated.withColumn("redacted_text", coalesce("redacted_text", "text"))


@cache
def built_in_recogniser() -> SemiCrf:
    """Return the default model, trained on synthetic sentences, for use when no annotated text is available."""
    return _fit_model(generate_examples())


def fit_recogniser(annotated: DataFrame, max_examples: int = 3_000) -> SemiCrf:
    """Fit a model on ``text`` and ``spans`` (formatted like ``personal_spans``). Texts should be a paragraph at most.

    Uses at most ``max_examples`` rows, sampled by hash, and at most that many token sequences. Nulls are treated as
    empty. Entities that exceed the token limit or do not align with token boundaries are labelled as non-entities.
    """
    sample = (
        annotated.select("text", "spans")
        .orderBy(xxhash64("text", "spans"))
        .take(max_examples)
    )
    return _fit_model(
        ((text or "", [tuple(span) for span in spans or []]) for text, spans in sample),
        max_examples,
    )


def _fit_model(
    examples: Iterable[tuple[str, list[Span]]], max_sequences: int | None = None
) -> SemiCrf:
    """Fit the CRF. Only outlines seen in a labelled entity get segment-level features; others use token features."""
    chunks = list(
        islice(
            (chunk for example in examples for chunk in _labelled_chunks(*example)),
            max_sequences,
        )
    )
    outlines = {
        passage.outline(start, end)
        for passage, _, _, entities in chunks
        for _, start, end in entities
    }

    def build_sequence(
        passage: Passage, chunk_start: int, chunk_end: int, entities: list[Entity]
    ) -> tuple:
        candidates = [
            (
                start - chunk_start,
                end - chunk_start,
                passage.features(start, end, passage.outline(start, end) in outlines),
            )
            for start, end in _candidate_segments(chunk_start, chunk_end)
        ]
        return (
            chunk_end - chunk_start,
            candidates,
            [
                (kind, start - chunk_start, end - chunk_start)
                for kind, start, end in entities
            ],
        )

    return fit_semi_crf([build_sequence(*chunk) for chunk in chunks], MAX_TOKENS)


def _candidate_segments(chunk_start: int, chunk_end: int) -> Iterator[tuple[int, int]]:
    for end in range(chunk_start + 1, chunk_end + 1):
        yield from (
            (start, end)
            for start in range(max(end - _MAX_ENTITY_TOKENS, chunk_start), end)
        )


def _labelled_chunks(
    text: str, spans: list[Span]
) -> Iterator[tuple[Passage, int, int, list[Entity]]]:
    kind_by_span = {(start, end): kind for kind, start, end in spans}
    passage = Passage(text)
    for chunk_start, chunk_end in _split_passage(passage, spans):
        entities = []
        for token_start, token_end in _candidate_segments(chunk_start, chunk_end):
            kind = kind_by_span.get(passage.span(token_start, token_end))
            if token_end - token_start <= MAX_TOKENS.get(kind, 0) and (
                not entities or entities[-1][2] <= token_start
            ):
                entities.append((kind, token_start, token_end))
        yield passage, chunk_start, chunk_end, entities


def _split_passage(passage: Passage, spans: list[Span]) -> Iterator[tuple[int, int]]:
    chunk_start = 0
    for token_index, (offset, _) in enumerate(passage.places):
        if token_index - chunk_start >= _MAX_TRAINING_TOKENS and not any(
            start < offset < end for _, start, end in spans
        ):
            yield chunk_start, token_index
            chunk_start = token_index
    if passage.tokens:
        yield chunk_start, len(passage.tokens)


def _detect_and_redact(
    search: SegmentSearch, data: bytes
) -> tuple[list[Span], list[Span], str | None]:
    text = data.decode(errors="replace")
    pattern_spans = find_pattern_spans(text)
    model_spans = search.entities(text)
    spans, max_pattern_end = list(pattern_spans), 0
    for start, from_model, end, kind in sorted(
        (s, source is model_spans, e, k)
        for source in (pattern_spans, model_spans)
        for k, s, e in source
    ):
        if not from_model:
            max_pattern_end = max(max_pattern_end, end)
        elif end > max_pattern_end:
            spans.append((kind, start, end))
    spans.sort(key=lambda span: (span[1], list(MAX_TOKENS).index(span[0])))
    return pattern_spans, spans, _redact(text, spans) if spans else None


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
