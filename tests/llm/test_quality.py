"""Tests for quality metrics against a Python reference, and the CRF against brute force. Low-quality texts are synthetic."""

import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np

from churnmill.llm import queries
from churnmill.llm.line_crf import LineCrf
from churnmill.llm.quality import HEURISTIC_LINE_MODEL, assess_quality, fit_line_model
from tests.compare import to_sorted_tuples
from tests.llm.texts import random_text, word_ngrams, words_of
from tests.rough_data import load_pandas

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SENTENCE = "The river rose fast through the night, and by morning the lower fields had become one big flat grey lake."


def plain_measures(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(30, 6, 3))
    paths = np.array(list(product((0, 1), repeat=6)))
    scores = features @ model.weights @ paths.T + [
        sum(model.transitions[step] for step in pairwise(p)) for p in paths
    ]
    decoded = model.decode(features.reshape(-1, 3), np.array([0, *[6] * 30, 0]))
    assert np.array_equal(decoded.reshape(30, 6), paths[scores.argmax(axis=1)])
    probabilities = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        model.marginals(features)[0][:, :, 1], probabilities @ paths
    )


def test_training_overrides_incorrect_prior():
    labels = np.random.default_rng(2).integers(0, 2, (100, 3)).repeat(4, axis=1)
    features = np.stack([labels - 0.5, np.ones(labels.shape)], axis=-1)
    model = LineCrf(np.array([-2.0, 1.0]), np.zeros((2, 2))).refit(features, labels)
    assert np.array_equal(
        model.decode(features.reshape(-1, 2), np.full(100, 12)), labels.ravel()
    )


def test_edge_case_metrics_match_reference(documents):
    texts = [
        None,
        "",
        "\n \n \n",
        "\r\n".join(["é😀\xa0<|>"] * 3),
        "a " * 9,
        random_text(0, 19),
        random_text(0, 20),
    ]
    texts += [
        f"{random_text(1, 15)} {random_text(2, 70)} {random_text(1, 15)}",
        random_text(3, 200_000, vocabulary=6).replace("w0 ", "\n"),
    ]
    rows = [*enumerate(texts), (None, SENTENCE), (4, "a " * 9)]
    result_df = assess_quality(documents(rows), HEURISTIC_LINE_MODEL)
    assert Counter(result_df.select(BASE_COLUMNS).collect()) == Counter(
        plain_measures(*row) for row in rows
    )
    assert result_df.where("base_failed AND kept").count() == 0


def test_content_ratio_determines_whether_document_is_kept(documents):
    menu = "Home | News | Sport | Weather | Shop | Contact"
    texts = [
        f"{menu}\n\n{SENTENCE}\nBUY NOW!!!",
        "\n".join([menu, SENTENCE, menu.upper(), menu.lower(), menu[::-1]]),
    ]
    result_df = assess_quality(documents(enumerate(texts)), HEURISTIC_LINE_MODEL)
    assert to_sorted_tuples(
        result_df.select("doc_id", "base_failed", "kept", "boilerplate_lines")
    ) == [
        (0, False, True, [0, 3]),
        (1, False, False, [0, 2, 3, 4]),
    ]


def test_falls_back_to_heuristic_model_without_labels(documents, frame):
    labels_df = frame("doc_id long, quality int", [(1, None), (None, 1)])
    assert fit_line_model(documents([(1, SENTENCE)]), labels_df) is HEURISTIC_LINE_MODEL
    assert assess_quality(documents([]), HEURISTIC_LINE_MODEL).count() == 0


def test_query_matches_reference_metrics_and_held_out_labels(spark, medium_dir):
    result_pdf = queries.line_quality(spark, medium_dir).toPandas()
    docs_pdf = load_pandas(medium_dir, "documents")
    assert sorted(result_pdf[BASE_COLUMNS].itertuples(index=False)) == sorted(
        map(plain_measures, docs_pdf.doc_id, docs_pdf.text)
    )
    labelled_pdf = result_pdf[~result_pdf.base_failed].merge(
        load_pandas(medium_dir, "labels")
    )
    held_out_pdf = labelled_pdf[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labelled_pdf.doc_id]
    ]
    assert (
        held_out_pdf.kept[held_out_pdf.quality == 1].all()
        and held_out_pdf.kept[held_out_pdf.quality == 0].mean() < 0.2
    )
