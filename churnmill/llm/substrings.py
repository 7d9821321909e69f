"""Substring deduplication: remove passages found in an earlier document, using Rabin-Karp hashes of word windows.

1. Each task hashes every window of its documents and keeps the smallest document id per hash. Only that posting
   is sent to the hash's bucket, so even a passage in a third of all documents adds just one posting per text
   slice. The task's other postings for the hash are known duplicates; they are flagged and salted across buckets.
2. Each bucket groups its postings by hash and flags all but the smallest document id as duplicates.
3. The duplicate hashes are grouped by document and joined to its text. Overlapping and adjacent windows are
   merged into maximal spans, which are removed.

Two windows are considered equal if they share a 64-bit hash and a bucket, which is assigned by a second hash. Bucket
size is bounded, so the false positive probability per window stays near 1e-13 regardless of corpus size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import Columns, select_id_and_text, make_text_udf
from churnmill.llm.postings import BLOCK_SCHEMA, Buckets, Postings
from churnmill.llm.ragged import (
    from_lists,
    run_offsets,
    run_indices,
    run_sums,
    to_lists,
)
from churnmill.llm.words import MULTIPLIERS, Words, factorize, mix64, rabin_karp
from churnmill.llm.workspace import Workspace

WINDOW_WORDS = 13

_DEDUP_RESULT_TYPE = "struct<text string, n_words long, n_removed long, removed array<struct<start long, end long>>>"


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, buckets: Buckets | None = None
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``
    before removal, ``n_removed``, and the ``removed`` spans as zero-based, end-exclusive word indices.

    Windows are matched against the original input. Duplicates within a document are kept. A null text stays null and
    has no words; a text shorter than the window is unchanged. Rows with the same id are not matched to each other,
    and rows with a null id are never matched. Other columns are ignored, and empty input gives an empty result.
    """
    return _with_dedup_result(docs.select("doc_id", "text"), window, buckets).select(
        "row.doc_id", "cut.*"
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate ``text`` like ``remove_duplicate_spans``, but keep all columns and drop fully duplicated rows."""
    deduped = _with_dedup_result(docs, window, None).where(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return deduped.select(
        F.col("row").withField("text", F.col("cut.text")).alias("row")
    ).select("row.*")


def repeated_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, buckets: Buckets | None = None
) -> DataFrame:
    """Return each ``doc_id`` that shares windows with a smaller id, along with the ``hashes`` of those windows."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    buckets = buckets or Buckets.for_texts(texts)

    def build_postings(batch: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
        words = Words.of(batch["text"])
        word_hashes, (starts, counts) = words.hashes(), words.windows(window)
        hashes, bucket_keys = (
            rabin_karp(word_hashes, starts, starts + window, base)
            for base in MULTIPLIERS
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        codes, first_idx = factorize(hashes)
        duplicate_idx = np.flatnonzero(doc_ids != doc_ids[first_idx][codes])
        bucket_keys[duplicate_idx] = mix64(
            hashes[duplicate_idx], doc_ids[duplicate_idx]
        )
        is_duplicate = np.zeros(len(hashes), bool)
        is_duplicate[duplicate_idx[factorize(bucket_keys[duplicate_idx])[1]]] = True
        should_emit = is_duplicate.copy()
        should_emit[first_idx] = True
        emit_idx = np.flatnonzero(should_emit)
        return (
            Postings(doc_ids, hashes, is_duplicate).take(emit_idx),
            bucket_keys[emit_idx],
        )

    def find_duplicates(postings: Postings) -> Columns:
        is_duplicate = postings.marks.copy()
        candidate_idx = np.flatnonzero(~postings.marks)
        shared_idx = candidate_idx[
            pd.Index(postings.values[candidate_idx]).duplicated(keep=False)
        ]
        sorted_idx = shared_idx[np.argsort(postings.doc_ids[shared_idx], kind="stable")]
        codes, first_idx = factorize(postings.values[sorted_idx])
        is_duplicate[sorted_idx] = (
            postings.doc_ids[sorted_idx]
            != postings.doc_ids[sorted_idx[first_idx]][codes]
        )
        duplicates = postings.take(np.flatnonzero(is_duplicate))
        return buckets.pack(duplicates, duplicates.doc_ids)

    def group_by_document(postings: Postings) -> Columns:
        order = np.argsort(postings.doc_ids, kind="stable")
        doc_ids, counts = np.unique(postings.doc_ids, return_counts=True)
        return doc_ids, to_lists(postings.values[order].view(np.int64), counts)

    duplicate_blocks = buckets.reduce(
        buckets.post(texts, build_postings), find_duplicates, BLOCK_SCHEMA
    )
    return buckets.reduce(
        duplicate_blocks, group_by_document, "doc_id long, hashes array<long>"
    )


def _with_dedup_result(
    docs: DataFrame, window: int, buckets: Buckets | None
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its deduplication result in ``cut``."""
    duplicates = Workspace(docs.sparkSession).store(
        "repeated_windows", repeated_windows(docs, window, buckets)
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    dedup_udf = make_text_udf(
        lambda texts, hashes: _cut(texts, hashes, window), _DEDUP_RESULT_TYPE
    )
    return rows.join(duplicates, "doc_id", "left").select(
        "row", dedup_udf(F.expr("string(row.text)"), "hashes").alias("cut")
    )


def _cut(texts: pa.Array, duplicate_hashes: pa.Array, window: int) -> pa.StructArray:
    words = Words.of(texts)
    starts, counts = words.windows(window)
    text_idx, (hashes, n_hashes) = run_indices(counts), from_lists(duplicate_hashes)
    window_keys = mix64(rabin_karp(words.hashes(), starts, starts + window), text_idx)
    is_duplicate = pc.is_in(
        window_keys, pa.array(mix64(hashes, run_indices(n_hashes)))
    ).to_numpy(zero_copy_only=False)
    starts = starts[is_duplicate]
    text_idx = text_idx[is_duplicate]

    is_new_span = (np.diff(text_idx, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window
    )
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window
    text_idx = text_idx[is_new_span]
    n_spans = np.bincount(text_idx, minlength=len(texts))
    word_offsets = words.firsts[text_idx]
    spans = pa.StructArray.from_arrays(
        [span_starts - word_offsets, span_ends - word_offsets], ["start", "end"]
    )
    deduped = pc.if_else(
        texts.is_valid(),
        _remove_word_spans(words, text_idx, span_starts, span_ends),
        None,
    )
    columns = [
        deduped,
        words.counts,
        run_sums(span_ends - span_starts, n_spans),
        to_lists(spans, n_spans),
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed"]
    )


def _remove_word_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove each word span with its trailing whitespace, or with its leading whitespace if it ends the text."""
    text_starts = words.text_starts[:-1]
    text_ends = words.text_starts[1:] - 1
    at_start = starts == words.firsts[text_idx]
    at_end = ends == (words.firsts + words.counts)[text_idx]
    prev_word_ends = np.where(at_start, text_starts[text_idx], words.ends[starts - 1])
    byte_starts = np.where(at_end, prev_word_ends, words.starts[starts])
    byte_ends = np.where(
        at_end, text_ends[text_idx], words.starts.take(ends, mode="clip")
    )

    boundaries = np.sort(
        np.concatenate(
            [text_starts, byte_starts, byte_ends, text_ends, [len(words.data)]]
        )
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    lengths = (
        text_ends
        - text_starts
        - run_sums(
            byte_ends - byte_starts, np.bincount(text_idx, minlength=len(text_starts))
        )
    )
    data = np.frombuffer(words.data, np.uint8)[keep_mask]
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(run_offsets(lengths)), pa.py_buffer(data)
    )
