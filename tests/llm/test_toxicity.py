"""Tests for the toxicity classifier on held-out documents. The insults used here are made-up words."""

import zlib

import numpy as np
import pytest

from churnmill.llm import queries
from churnmill.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    non_negative_risk,
    score_toxicity,
)
from churnmill.sources.dataset import read_table
from tests.llm.texts import random_text
from tests.plain_models import reference_auc
from tests.rough_data import load_pandas

INSULTS = ["Grobnik", "zarfle!", "ÜBLORK", "snargle,", "vexmo"]


def text(doc_id):
    insults = (
        [INSULTS[(doc_id + offset) % 5] for offset in range(3)]
        if doc_id % 8 == 0
        else []
    )
    return " ".join([random_text(doc_id, 20 + doc_id % 100, vocabulary=2000), *insults])


def test_risk_is_clamped_and_gradient_matches_finite_differences():
    is_toxic = np.arange(10) < 3
    for margins in (np.linspace(-1, 1, 10), np.where(is_toxic, 3.0, -3.0)):
        risk, gradient = non_negative_risk(margins, is_toxic, 0.3)
        perturbed_risks = [
            non_negative_risk(margins + 1e-6 * direction, is_toxic, 0.3)[0]
            for direction in np.eye(10)
        ]
        np.testing.assert_allclose((perturbed_risks - risk) / 1e-6, gradient, atol=1e-6)
    assert risk == pytest.approx(0.3 / (1 + np.exp(3)))


def test_detects_unlabelled_toxic_texts_from_positive_labels_and_prior(
    documents, frame
):
    rows = [
        *((doc_id, text(doc_id)) for doc_id in range(1600)),
        (None, text(8)),
        (3, text(3)),
        (2000, None),
    ]
    labels_df = frame(
        "doc_id long, toxic int",
        [*((doc_id, 1) for doc_id in range(0, 1600, 24)), (0, 1), (1, None), (None, 1)],
    )
    model = fit_toxicity(documents(rows), labels_df, prior=1 / 8)

    test_rows = [(doc_id, text(doc_id)) for doc_id in range(3000, 3200)]
    test_rows += [(1, None), (2, ""), (2, ""), (3, random_text(0, 300_000))]
    test_rows.append((8, f"{random_text(0, 5000)} {' '.join(INSULTS).lower()}"))
    scored = score_toxicity(documents(test_rows), model).collect()
    assert len(scored) == len(test_rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.predicted == (row.doc_id % 8 == 0) == (row.score >= 0.5) for row in scored
    )
    non_toxic_df = drop_toxic(documents(test_rows), model)
    assert (
        non_toxic_df.columns == documents([]).columns
        and non_toxic_df.count() == len(test_rows) - 26
    )


def test_repeated_insult_raises_score_with_diminishing_returns(documents, frame):
    labels_df = frame(
        "doc_id long, toxic int", [(doc_id, 1) for doc_id in range(0, 800, 16)]
    )
    model = fit_toxicity(
        documents([(doc_id, text(doc_id)) for doc_id in range(800)]),
        labels_df,
        prior=1 / 8,
    )
    test_rows = [
        (term_count, " ".join([INSULTS[0]] * term_count + ["-"] * (60 - term_count)))
        for term_count in range(4)
    ]
    scores = (
        score_toxicity(documents(test_rows), model)
        .toPandas()
        .sort_values("doc_id")
        .score.to_numpy()
    )
    logit_gains = np.diff(np.log(scores / (1 - scores)))
    assert logit_gains[0] > logit_gains[1] > logit_gains[2] > 0


def test_detects_rare_insult_despite_many_terms_with_stronger_evidence(
    documents, frame
):
    common_toxic = [
        random_text(seed, 600, vocabulary=2500).replace("w", "x") for seed in range(100)
    ]
    rare_toxic = [
        f"{random_text(seed, 20, vocabulary=50)} vexmo" for seed in range(100, 108)
    ]
    non_toxic = [random_text(seed, 20, vocabulary=50) for seed in range(108, 1080)]
    labels_df = frame("doc_id long, toxic int", [(doc_id, 1) for doc_id in range(108)])
    model = fit_toxicity(
        documents(enumerate(common_toxic + rare_toxic + non_toxic)),
        labels_df,
        prior=0.1,
    )

    test_rows = [
        (0, random_text(5000, 20, vocabulary=50)),
        (1, f"{random_text(5000, 20, vocabulary=50)} vexmo"),
    ]
    assert {
        row.doc_id: row.predicted
        for row in score_toxicity(documents(test_rows), model).collect()
    } == {0: 0, 1: 1}
    assert len(model.terms) > 2500


def test_predicts_non_toxic_without_training_examples(documents, frame):
    model = fit_toxicity(documents([]), frame("doc_id long, toxic int", []))
    assert [
        row.predicted
        for row in score_toxicity(documents([(None, text(8))]), model).collect()
    ] == [0]
    assert score_toxicity(documents([]), model).count() == 0


def test_query_ranks_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores_pdf = queries.toxicity_scores(spark, medium_dir).toPandas()
    labels_pdf = load_pandas(medium_dir, "labels")
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (
        reference_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.8
        and (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.93
    )

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "toxic"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_df = read_table(spark, medium_dir, "documents")
    rescored_pdf = score_toxicity(
        docs_df, queries.toxicity_model(spark, docs_df, str(tmp_path))
    ).toPandas()
    np.testing.assert_allclose(
        rescored_pdf.sort_values("doc_id").score, scores_pdf.sort_values("doc_id").score
    )
