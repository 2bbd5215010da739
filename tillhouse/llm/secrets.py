"""Secret detection using three regex patterns and a conditional random field (CRF) for the rest.

The CRF assigns BIO (begin, inside, outside) tags to tokens. Its features cover token shape,
neighbouring words and file kind, so it detects credentials that the patterns miss, such as a
password in a URL or the body of a private key.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.crf import CONNECTOR_CHARS, Chain, Crf, Example, fit_crf
from tillhouse.llm.secret_examples import generate_synthetic_examples
from tillhouse.llm.texts import (
    CodePointBatch,
    build_character_table,
    to_code_points,
    map_texts,
)

BEGIN, INSIDE = 1, 2
TRAINING_EXAMPLES = 3_000

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN, _MARK = (1 << bit for bit in range(6))
_CASE_MASK = _LOWER | _UPPER | _DIGIT
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 9, 13, 16, 20, 24, 32, 48], np.arange(49), "right"
)
_KEY_PUNCTUATION = to_code_points(CONNECTOR_CHARS)
_CHARACTERS_PER_SETTING = 40
_REGULARIZATION = 0.1


def _build_character_classes() -> np.ndarray:
    classes = np.where(
        build_character_table(np.char.isalnum), _LOWER | _NOT_HEX | _FOREIGN, _MARK
    )
    classes[build_character_table(np.char.isspace)] = 0
    classes[ord("\n")] = _MARK
    classes[ord("0") : ord("9") + 1] = _DIGIT
    classes[ord("a") : ord("z") + 1] = _LOWER | _NOT_HEX
    classes[ord("A") : ord("Z") + 1] = _UPPER | _NOT_HEX
    classes[to_code_points("abcdefABCDEF")] ^= _NOT_HEX
    return classes.astype(np.uint8)


_CHARACTER_CLASSES = _build_character_classes()


def build_token_chain(texts: pa.Array, file_kinds: np.ndarray | None = None) -> Chain:
    """Tokenise texts into alphanumeric runs, single symbols and newlines, and add CRF features.

    If the texts are file fragments, pass `detect_file_kinds` of the full files as `file_kinds`.
    """
    file_kinds = detect_file_kinds(texts) if file_kinds is None else file_kinds
    classes = _CHARACTER_CLASSES[CodePointBatch(texts).codes]
    cases = classes & _CASE_MASK
    is_symbol = classes == _MARK
    continues_token = (cases != 0) & (np.roll(cases, 1) != 0)
    starts = np.flatnonzero((classes != 0) & ~continues_token)
    ends = np.flatnonzero((classes != 0) & ~np.roll(continues_token, -1)) + 1
    chain = Chain(CodePointBatch(texts, lower=True), starts, ends)
    neighbour = chain.neighbour
    lengths = ends - starts
    token_hash = chain.characters.hasher()(starts, ends)

    # Random strings switch between lowercase, uppercase and digits far more often than identifiers.
    transitions = np.flatnonzero(continues_token & (cases != np.roll(cases, 1)))
    transitions = np.bincount(
        np.searchsorted(ends, transitions, "right"), minlength=len(starts)
    )
    class_flags = np.bitwise_or.reduceat(classes, starts)
    shape_code = (
        _LENGTH_BUCKETS.take(lengths, mode="clip") * 8 + np.minimum(transitions, 7)
    ) * 64 + class_flags
    shape = np.where(is_symbol[starts], token_hash, shape_code.view(np.uint64))

    # A chunk is a contiguous run of letters, digits and the punctuation used in keys.
    is_adjacent = (starts == neighbour(ends, -1)) & (starts > 0)
    in_chunk = ~is_symbol[starts] | np.isin(
        chain.characters.codes[starts], _KEY_PUNCTUATION
    )
    chunk_ids = np.cumsum(~(is_adjacent & in_chunk & neighbour(in_chunk, -1))) - 1
    chunk_transitions, chunk_length = (
        _LENGTH_BUCKETS.take(
            np.bincount(chunk_ids, values).astype(np.int64), mode="clip"
        )[chunk_ids]
        for values in (transitions, lengths)
    )
    randomness = chunk_transitions * 2 + is_adjacent
    shape_with_spacing = shape + is_adjacent
    prev_shape = neighbour(shape_with_spacing, -1)
    next_shape = neighbour(shape_with_spacing, 1)
    digit_symbol_flags = class_flags & (_DIGIT | _MARK)
    return chain.described(
        [token_hash],
        [shape_with_spacing],
        [class_flags, randomness],
        [chunk_transitions, chunk_length],
        [shape, np.repeat(file_kinds, np.diff(chain.firsts()))],
        [shape_with_spacing, prev_shape],
        [digit_symbol_flags, prev_shape],
        [digit_symbol_flags, next_shape],
        [next_shape, neighbour(shape_with_spacing, 2)],
        [prev_shape, neighbour(shape_with_spacing, -2)],
        *(
            [digit_symbol_flags, neighbour(token_hash, offset)]
            for offset in (-4, -3, -2, -1, 1)
        ),
    )


def detect_file_kinds(texts: pa.Array) -> np.ndarray:
    """Return bit flags per text: 2 for a private key header, 1 for a high assignment density."""
    assignment_counts = sum(
        np.asarray(pc.count_substring(texts, sep), np.int64) for sep in "=:"
    )
    has_private_key = np.asarray(pc.match_substring_regex(texts, "PRIVATE KEY-----"))
    return has_private_key * 2 + (
        assignment_counts * _CHARACTERS_PER_SETTING > np.asarray(pc.utf8_length(texts))
    )


def fit_secret_tagger(examples: Sequence[Example] | None = None) -> Crf:
    """Train the CRF on passages with (start, end) secret spans, using synthetic data by default."""
    texts, spans = zip(*(examples or generate_synthetic_examples(TRAINING_EXAMPLES)))
    chain = build_token_chain(pa.array(texts))
    tags = np.zeros(len(chain.starts), np.int64)
    for token_slice in chain.covered(spans):
        tags[token_slice] = INSIDE
        tags[token_slice][:1] = BEGIN
    allowed_transitions = np.array(
        [[True, True, False], [True, True, True], [True, True, True]]
    )
    return fit_crf(chain, tags, allowed_transitions, _REGULARIZATION)


def predict_secret_spans(texts: pa.Array, tagger: Crf) -> list[list[tuple[int, int]]]:
    """Return each text's (start, end) secret spans from the most likely tag sequence."""
    file_kinds = detect_file_kinds(texts)
    layout, starts, ends, scores = tagger.read(
        texts, lambda chunks, idx: build_token_chain(chunks, file_kinds[idx])
    )
    tags = tagger.best_tags(scores)
    is_span_end = (tags > 0) & (np.roll(tags, -1) != INSIDE)
    return layout.spans_by_text(starts[tags == BEGIN], ends[is_span_end])


def scan_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return each row's `doc_id` and `spans`: the `kind`, `start` and `end` of its secrets.

    Offsets are in code points, end-exclusive. Spans are sorted by start, then by kind in `PATTERNS`
    order, with CRF spans last. All regex matches are kept, and a CRF span is added unless a match
    contains it. The `tagged` column holds all CRF spans.

    A regex span covers the full match, so an assignment span runs from the keyword to the end of
    the value. The minimum length applies only to the value.

    Texts are not truncated, and null or empty texts have no spans. Duplicate rows and null ids are
    processed like any other row. Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array):
        regex_spans = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in PATTERNS.items():
            # Prefilter with Arrow's fast regex engine to skip texts that have no match.
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    if len(match[match.lastindex]) >= min_length:
                        regex_spans[row].append((kind, *match.span()))
        crf_spans = predict_secret_spans(texts, tagger)
        return [
            list(_merge_spans(*spans)) for spans in zip(regex_spans, crf_spans)
        ], crf_spans

    offset_fields = "start: long, end: long"
    schema = f"spans array<struct<kind: string, {offset_fields}>>, tagged array<struct<{offset_fields}>>"
    return map_texts(docs, ["doc_id"], scan_batch, schema)


def _merge_spans(
    regex_spans: list[tuple[str, int, int]], crf_spans: list[tuple[int, int]]
):
    spans = regex_spans + [(TAGGED, *span) for span in crf_spans]
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            max_end = max(max_end, end)
            yield kind, start, end


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, a digest of its regex spans, and all of its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(
        read_table(spark, data_dir, "documents"), fit_secret_tagger()
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("tagged").cast("long").alias("n_tagged"),
        F.size(filter_by_kind(TAGGED)).cast("long").alias("n_added"),
    )
