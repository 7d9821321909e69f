"""Quality filtering: a CRF labels lines as content or boilerplate, and documents are filtered on their content share.

Labelling needs no shuffle. Two base rules, on length and repeated phrases, reject a text regardless of its labels.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import Columns, select_id_and_text, map_texts
from churnmill.llm.fitting import sample_by_hash
from churnmill.llm.line_crf import LineCrf
from churnmill.llm.ragged import run_indices, concat_ranges, run_sums, to_lists
from churnmill.llm.words import Words, mix64, rabin_karp
from churnmill.operators.matrices import to_matrix, to_vectors

MIN_WORDS = 20
PHRASE_WORDS = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

# Training sequences of SEQUENCE_LINES lines concatenate runs of up to RUN_LINES lines from different documents.
RUN_LINES = 4
SEQUENCE_LINES = 16

# Heuristic weights used to initialise training. Every line feature is in the range [0, 1].
_PRIOR_WEIGHTS = {
    "constant": 1.5,
    "length": 2.0,
    "ends_sentence": 1.0,
    "symbols_per_word": -8.0,
    "exclamations_per_word": -6.0,
    "capital_share": -6.0,
    "digit_share": -4.0,
    "odd_word_length": -4.0,
    "stutter_share": -6.0,
    "repeated_phrase_share": -2.0,
    "repeats_a_line": -2.0,
}
HEURISTIC_LINE_MODEL = LineCrf(np.array(list(_PRIOR_WEIGHTS.values())), np.eye(2))

_ASSESSMENT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_chars long, boilerplate_lines array<int>"
)


def assess_quality(
    docs: DataFrame, model: LineCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Compute quality metrics over each full text, label its lines, and flag whether it passes the filter.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in 8-word phrases that
    occur more than once), ``base_failed``, ``kept``, ``content_share`` (fraction of word characters in content lines)
    and ``boilerplate_lines`` (zero-based). Ties are labelled as content, and ``min_content_share`` is inclusive.

    A null or empty text has all-zero metrics and fails the base rules. Null and duplicate ids pass through. Other
    columns are ignored, and empty input gives an empty result.
    """

    def assess_batch(batch: pa.RecordBatch) -> Columns:
        lines = _Lines.of(batch["text"])
        is_content = model.decode(lines.features, lines.per_text)
        content_chars = lines.chars * is_content
        metrics = (
            lines.words,
            lines.chars,
            lines.symbols,
            lines.is_repeat,
            lines.phrase_words,
            content_chars,
        )
        boilerplate_lines = to_lists(
            lines.numbers[~is_content], run_sums(~is_content, lines.per_text)
        )
        return (
            batch["doc_id"],
            *(run_sums(metric, lines.per_text) for metric in metrics),
            boilerplate_lines,
        )

    metrics_df = map_texts(select_id_and_text(docs), assess_batch, _ASSESSMENT_SCHEMA)
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    share = F.expr("content_chars / greatest(word_chars, 1)")
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (share >= min_content_share),
        "content_share": share,
    }
    return metrics_df.withColumns(result_cols).select(
        *metrics_df.columns[:-2], *result_cols, "boilerplate_lines"
    )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 16_000
) -> LineCrf:
    """Train on at most ``max_lines`` lines from at most ``max_docs`` documents that have a 0/1 ``quality`` label.

    Lines inherit their document's label and are concatenated into sequences that interleave content and
    boilerplate. Null labels are ignored, and the minimum is used when an id has several labels. Returns
    ``HEURISTIC_LINE_MODEL`` if there are no labelled lines.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        lines = _Lines.of(batch["text"])
        line_labels = batch.select(["doc_id", "is_content"]).take(
            run_indices(lines.per_text)
        )
        return (
            *line_labels.columns,
            lines.numbers // RUN_LINES,
            lines.numbers,
            to_vectors(lines.features),
        )

    labelled = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(int(quality)) > 0 AS is_content"))
    )
    train_docs = select_id_and_text(docs).join(
        F.broadcast(sample_by_hash(labelled, max_docs, "doc_id")), "doc_id"
    )
    lines = map_texts(
        train_docs,
        extract_features,
        "doc_id long, is_content boolean, run long, line long, features array<double>",
    )
    sample = (
        lines.orderBy(F.xxhash64("doc_id", "run"), "line", "features")
        .limit(max_lines)
        .toArrow()
    )
    sample = sample[: len(sample) // SEQUENCE_LINES * SEQUENCE_LINES]
    if not len(sample):
        return HEURISTIC_LINE_MODEL
    features = to_matrix(sample["features"].combine_chunks()).reshape(
        -1, SEQUENCE_LINES, len(_PRIOR_WEIGHTS)
    )
    return HEURISTIC_LINE_MODEL.refit(
        features, sample["is_content"].to_numpy().reshape(-1, SEQUENCE_LINES)
    )


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines of a batch: the line count per text, and each line's number, metrics and features."""

    per_text: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    is_repeat: np.ndarray
    phrase_words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        words = Words.of(texts)
        data = np.frombuffer(words.data, np.uint8)
        hashes = words.hashes()
        newlines = np.flatnonzero(data == ord("\n"))
        all_line_counts = np.diff(np.searchsorted(newlines, words.text_starts))
        all_word_counts = np.diff(np.searchsorted(words.starts, newlines), prepend=0)
        has_word = all_word_counts > 0
        lines_per_text = run_sums(has_word, all_line_counts)
        n_words = all_word_counts[has_word]
        sizes = np.diff(newlines, prepend=-1)[has_word] - 1
        starts = newlines[has_word] - sizes

        def count_bytes(targets: bytes | range) -> np.ndarray:
            is_match = np.frombuffer(
                words.data.translate(bytes(byte in targets for byte in range(256))),
                bool,
            )
            positions = np.flatnonzero(is_match)
            return np.diff(np.searchsorted(positions, starts), append=len(positions))

        chars = run_sums(words.ends - words.starts, n_words) - count_bytes(
            range(0x80, 0xC0)
        )
        symbols = count_bytes(SYMBOLS)
        is_duplicate = pd.Index(
            mix64(words.span_hashes(starts, sizes), run_indices(lines_per_text))
        ).duplicated()
        phrase_words = run_sums(_in_repeated_phrase(words, hashes), n_words)
        repeats_prev_word = hashes == np.roll(hashes, 1)
        repeats_prev_word[n_words.cumsum() - n_words] = False
        features = {
            "constant": np.ones(len(starts)),
            "length": np.log(n_words) / np.log(200),
            "ends_sentence": np.isin(
                data[words.ends[n_words.cumsum() - 1] - 1], list(b'.?"')
            ),
            "symbols_per_word": symbols / n_words,
            "exclamations_per_word": count_bytes(b"!") / n_words,
            "capital_share": count_bytes(string.ascii_uppercase.encode())
            / np.maximum(chars, 1),
            "digit_share": count_bytes(string.digits.encode()) / np.maximum(chars, 1),
            "odd_word_length": np.abs(chars / n_words - 5.5) / 20,
            "stutter_share": run_sums(repeats_prev_word, n_words) / n_words,
            "repeated_phrase_share": phrase_words / n_words,
            "repeats_a_line": is_duplicate,
        }
        matrix = np.minimum(
            np.column_stack([features[name] for name in _PRIOR_WEIGHTS]), 1
        )
        line_numbers = concat_ranges(0, all_line_counts)[has_word]
        return cls(
            lines_per_text,
            line_numbers,
            n_words,
            chars,
            symbols,
            is_duplicate,
            phrase_words,
            matrix,
        )


def _in_repeated_phrase(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts, counts = words.windows(PHRASE_WORDS)
    phrase_hashes = mix64(
        rabin_karp(hashes, starts, starts + PHRASE_WORDS), run_indices(counts)
    )
    repeated_starts = starts[pd.Index(phrase_hashes).duplicated(keep=False)]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(PHRASE_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
