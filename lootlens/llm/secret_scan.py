"""Detect and redact credentials using three regex rules, plus a conditional random field (CRF) for what they miss."""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    sequence,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
)

from lootlens.llm.batches import (
    Batches,
    map_batches,
    ragged_range,
    slice_batches,
    sanitize_text,
)
from lootlens.llm.crf import BEGIN, INSIDE, LinearChainCRF, fit_crf, tagged_spans
from lootlens.llm.secret_examples import Example, generate_example
from lootlens.llm.secret_features import NUM_BOUNDARY_TYPES, Tokens
from lootlens.sources.location import Location

# Rule name -> (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 16),
    "hex": (rb"([0-9a-f]{32,})", 32),
}
TAGGER_SECRET_TYPE = "tagged"
SECRET_TYPES = (*RULES, TAGGER_SECRET_TYPE)

TRAINING_PASSAGES = 6000
REDACTED = "[SECRET]"

_PASSAGE_CHARS = 160
_LEXICON_SIZE = 512
_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and the lexicon used for its word features."""

    lexicon: Sequence[str]
    field: LinearChainCRF

    def spans(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the secrets in the highest-scoring tag sequence."""
        first_tokens, last_tokens = tagged_spans(
            self.field.best_tags(tokens.chain(self.lexicon)[0])
        )
        return tokens.starts[first_tokens], tokens.ends[last_tokens]


def fit_tagger(
    docs: DataFrame,
    labelled: Sequence[Example] = (),
    passages: int = TRAINING_PASSAGES,
    seed: int = 42,
) -> Tagger:
    """Fit a tagger on a hash sample of at most ``passages`` short passages of ``docs``, and on any ``labelled`` texts.

    The passages provide typical text from this corpus, with rule matches labelled as secrets. Each is augmented with a
    synthetic credential or hard negative. Small corpora are sampled several times per text; an empty corpus also works.
    """
    text = col("text")
    sample_hash = col("lot")
    n_docs = max(docs.count(), 1)
    samples_per_doc = -(-passages // n_docs)
    start = pmod(sample_hash, greatest(length(text) - _PASSAGE_CHARS + 1, lit(1)))
    # Drop the first and last word of each passage, as they may be truncated secrets that the rules no longer match.
    passage = regexp_extract(
        substring(text, start.cast("int") + 1, lit(_PASSAGE_CHARS)), r"(?s)\s(.*)\s", 1
    )
    sample = (
        docs.select(
            sanitize_text("text").alias("text"),
            explode(sequence(lit(1), lit(samples_per_doc))).alias("draw"),
        )
        .withColumn("lot", shiftrightunsigned(xxhash64(lit(seed), "draw", text), 1))
        # Pre-filter by hash so that each task does not send a full ``passages`` rows to the final sort.
        .filter(sample_hash / 2.0**63 * n_docs * samples_per_doc <= 2 * passages)
        .select(sample_hash, passage.alias("passage"))
        .distinct()
    )
    texts = [
        row.passage
        for row in sample.orderBy("lot", "passage").limit(passages).collect()
    ] or [""]
    rule_spans = find_secret_spans(pa.array(texts), None).to_pylist()
    corpus_examples = [
        Example(text, [(span["start"], span["end"]) for span in spans])
        for text, spans in zip(texts, rule_spans)
    ]
    rng = random.Random(seed)
    return fit_on_examples(
        [
            *(
                generate_example(corpus_examples[i % len(corpus_examples)], rng)
                for i in range(passages)
            ),
            *labelled,
        ],
        seed,
    )


def fit_on_examples(examples: Sequence[Example], seed: int = 42) -> Tagger:
    """Fit a tagger on labelled examples only. Any token that overlaps a secret span is tagged as part of it."""
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    byte_spans = [
        [text_start + len(text[:char_offset].encode()) for char_offset in span]
        for text_start, (text, spans) in zip(tokens.text_starts, examples)
        for span in spans
    ]
    starts, ends = np.reshape(byte_spans, (-1, 2)).T
    first_tokens = np.searchsorted(tokens.ends, starts, "right")
    tags = np.zeros(len(tokens.starts), np.int8)
    tags[first_tokens] = BEGIN
    tags[
        ragged_range(
            first_tokens + 1, np.searchsorted(tokens.starts, ends) - first_tokens - 1
        )
    ] = INSIDE
    lexicon = tokens.commonest_words(_LEXICON_SIZE)
    sequences, n_features = tokens.chain(lexicon)
    return Tagger(
        lexicon, fit_crf(sequences, tags, n_features, NUM_BOUNDARY_TYPES, seed)
    )


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Write a tagger to a new JSON file, so that later deliveries are scanned consistently without refitting.

    The lexicon contains the most frequent tokens of the training passages, so the file is as sensitive as the corpus.
    """
    weights = {name: values.tolist() for name, values in vars(tagger.field).items()}
    Location(spark, path).write_json(
        {"lexicon": list(tagger.lexicon), "weights": weights}
    )


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger written by :func:`save_tagger`."""
    record = Location(spark, path).read_json()
    weights = {
        name: np.array(values, np.int32) for name, values in record["weights"].items()
    }
    return Tagger(record["lexicon"], LinearChainCRF(**weights))


def find_secrets(
    docs: DataFrame, tagger: Tagger, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with a ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Each of the ``RULES`` yields its leftmost non-overlapping matches, excluding those below
    its minimum length, and ``tagger`` adds spans of kind 'tagged'. Spans of different kinds may overlap; they are sorted
    by start, then in ``SECRET_TYPES`` order. Texts are scanned in full, without a shuffle. Null texts are treated as
    empty, duplicate rows are preserved, and other columns are ignored.

    An 'assign' span covers only the assigned value, which is the part to redact. With ``whole_matches`` it covers the
    full regex match, starting at the credential name.
    """

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            spans = find_secret_spans(batch["text"], tagger, whole_matches)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return map_batches(_texts(docs), scan_batches, f"doc_id BIGINT, {_SPANS_SCHEMA}")


def redact_secrets(
    docs: DataFrame, tagger: Tagger, replacement: str = REDACTED
) -> DataFrame:
    """Like :func:`find_secrets`, but also return ``text`` with one ``replacement`` per contiguous run of secret spans."""

    def redact_text(text: str, spans: list[dict]) -> str:
        clean_segments, position = [], 0
        for span in spans:
            if span["start"] > position or not clean_segments:
                clean_segments.append(text[position : span["start"]])
            position = max(position, span["end"])
        return replacement.join([*clean_segments, text[position:]])

    def redact_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            spans = find_secret_spans(batch["text"], tagger)
            texts = pa.array(
                map(redact_text, batch["text"].to_pylist(), spans.to_pylist()),
                pa.string(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": texts, "spans": spans}
            )

    return map_batches(
        _texts(docs), redact_batches, f"doc_id BIGINT, text STRING, {_SPANS_SCHEMA}"
    )


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def find_secret_spans(
    texts: pa.Array, tagger: Tagger | None, whole_matches: bool = False
) -> pa.ListArray:
    """Return the list of secret spans for each text."""
    tokens = Tokens(texts)
    type_ids, starts, ends = (
        np.array(
            list(_find_rule_matches(tokens.data.tobytes(), whole_matches)), np.int64
        )
        .reshape(-1, 3)
        .T
    )
    if tagger is not None:
        starts, ends = np.hstack([(starts, ends), tagger.spans(tokens)])
        type_ids = np.append(
            type_ids,
            np.full(
                len(starts) - len(type_ids), SECRET_TYPES.index(TAGGER_SECRET_TYPE)
            ),
        )
    order = np.lexsort((type_ids, starts))
    continuation_offsets = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    type_ids, starts, ends = type_ids[order], starts[order], ends[order]
    list_offsets = np.searchsorted(starts, tokens.text_starts)
    text_starts = np.repeat(tokens.text_starts[:-1], np.diff(list_offsets))
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (text_starts, starts, ends)
    )
    fields = [
        pa.array(SECRET_TYPES).take(type_ids),
        starts - text_starts,
        ends - text_starts,
    ]
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
    )


def _find_rule_matches(
    data: bytes, whole_matches: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(type_id, start, end)`` per match. No pattern matches a newline, so newline-joined texts can be scanned together."""
    for type_id, (pattern, min_length) in enumerate(RULES.values()):
        for match in re.finditer(pattern, data):
            if len(match[match.lastindex]) >= min_length:
                yield type_id, *match.span(0 if whole_matches else match.lastindex)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
