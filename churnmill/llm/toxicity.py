"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

Unlabelled text is a mixture of clean text and a fraction ``prior`` of toxic text, so the loss on clean text can be
estimated as the loss on unlabelled text minus ``prior`` times the loss on toxic text. A flexible model overfits and
drives this estimate below zero; the non-negative risk estimator (Kiryo et al., 2017) clips it at zero.

The model is linear in term features (words and word stems), with non-negative weights, and in the log of the text
length. Clean text around a toxic passage therefore barely lowers its score. Term frequency saturates: a feature is 1
for one occurrence and approaches 2 for many, so a repeated insult counts for more than an incidental mention.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import (
    Columns,
    make_batch_builder,
    select_id_and_text,
    map_texts,
    make_text_udf,
)
from churnmill.llm.fitting import adam, sample_by_hash, sigmoid
from churnmill.llm.ragged import (
    from_lists,
    run_offsets,
    run_indices,
    run_sums,
    to_lists,
)
from churnmill.llm.words import Words
from churnmill.llm.workspace import Workspace

STEM_BYTES = (4, 5, 6, 7)
# A candidate term must occur in this many toxic texts and reach this log-likelihood ratio (in nats).
MIN_EXAMPLES = 3
MIN_EVIDENCE = 6.0
L1_PENALTY = 0.03
TRAINING_STEPS = 400
# Fraction of term features dropped at each step, so that terms that usually co-occur each learn their own weight.
DROPOUT = 0.3

_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_SAMPLE_SCHEMA = "text_hash long, family long, is_toxic boolean, n_words long, terms array<int>, uses array<int>"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed ``terms``. ``weights`` holds the term weights, the length weight and the intercept."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Score the whole text from 0 to 1, where 0.5 or higher is toxic. Null text is scored as an empty string."""

        def score_batch(texts: pa.Array) -> np.ndarray:
            terms, text_indices, n_words = _hash_terms(texts)
            return sigmoid(
                _Design.of(
                    terms, np.ones_like(terms), text_indices, n_words, self.terms
                ).times(self.weights)
            )

        return make_text_udf(score_batch, "double")(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each input row.

    Null and empty texts are scored as having no words. Null and duplicate ids are preserved. Other columns are
    ignored, and empty input produces an empty result.
    """
    scored_df = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose text scores below 0.5, keeping all columns."""
    return docs.filter(model.score(F.col("text")) < 0.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 8000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Fit on up to ``max_positives`` documents labelled ``toxic`` = 1 and ``max_unlabelled`` from the whole corpus.

    ``prior`` is the fraction of toxic documents in the corpus and defaults to their fraction of the labelled ones.
    Label 0 is used only for that estimate. Null labels are ignored, and an id with several labels takes the maximum.
    Rows with a null id are not sampled. Without positive examples, the model never predicts toxic.
    """
    texts_df = select_id_and_text(docs)
    ids_df = texts_df.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    labelled_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS is_toxic"))
    )
    labelled_df = labelled_df.join(ids_df, "doc_id", "left_semi")
    if prior is None:
        prior = labelled_df.agg(F.expr("avg(int(is_toxic))")).first()[0] or 0.0
    unlabelled_df = sample_by_hash(ids_df, max_unlabelled, "doc_id").withColumn(
        "is_toxic", F.lit(False)
    )
    sampled_ids_df = sample_by_hash(
        labelled_df.filter("is_toxic"), max_positives, "doc_id"
    ).unionByName(unlabelled_df)

    with Workspace(docs.sparkSession) as workspace:
        sample_df = workspace.store(
            "sample",
            map_texts(
                texts_df.join(F.broadcast(sampled_ids_df), "doc_id"),
                _featurize_batch,
                _SAMPLE_SCHEMA,
            ),
        )
        vocabulary = _candidate_terms(sample_df, prior)
        if not len(vocabulary):
            return ToxicityModel(vocabulary, np.array([0.0, -8.0]))
        examples = _filter_sample_terms(sample_df, vocabulary)
        examples = sample_by_hash(
            examples, max_positives + max_unlabelled, "text_hash", "is_toxic"
        ).toArrow()

    (terms, n_terms), (term_counts, _) = (
        from_lists(examples[name].combine_chunks()) for name in ("terms", "uses")
    )
    design = _Design.of(
        terms,
        term_counts,
        run_indices(n_terms),
        examples["n_words"].to_numpy(),
        vocabulary,
    )
    return ToxicityModel(
        vocabulary, _minimise_risk(design, examples["is_toxic"].to_numpy(), prior)
    )


def non_negative_risk(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the sigmoid-loss PU risk and its gradient with respect to the margins. Non-toxic rows are unlabelled."""
    positive_weights = prior * is_toxic / max(is_toxic.sum(), 1)
    unlabelled_weights = ~is_toxic / max((~is_toxic).sum(), 1)
    scores = sigmoid(margins)
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = (unlabelled_weights - positive_weights) @ scores
    score_grads = (unlabelled_weights - positive_weights) * (
        negative_risk > 0
    ) - positive_weights
    return positive_risk + max(negative_risk, 0), score_grads * scores * (1 - scores)


@dataclass(frozen=True)
class _Design:
    """A sparse design matrix with one row per text: saturated term frequencies, negative log length, and a constant 1."""

    rows: np.ndarray
    columns: np.ndarray
    strengths: np.ndarray
    lengths: np.ndarray
    n_terms: int

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        counts: np.ndarray,
        text_indices: np.ndarray,
        n_words: np.ndarray,
        vocabulary: np.ndarray,
    ) -> "_Design":
        term_indices = pc.index_in(terms, pa.array(vocabulary))
        matched = np.flatnonzero(term_indices.is_valid().to_numpy(zero_copy_only=False))
        keys, inverse = np.unique(
            text_indices[matched] << 32 | term_indices.drop_null().to_numpy(),
            return_inverse=True,
        )
        totals = np.bincount(inverse, counts[matched])
        return cls(
            keys >> 32,
            keys & 0xFFFFFFFF,
            2 * totals / (totals + 1),
            np.log1p(n_words / 100),
            len(vocabulary),
        )

    def thinned(self, rng: np.random.Generator) -> "_Design":
        keep_mask = rng.random(len(self.strengths)) >= DROPOUT
        return replace(self, strengths=self.strengths * keep_mask / (1 - DROPOUT))

    def times(self, weights: np.ndarray) -> np.ndarray:
        term_margins = np.bincount(
            self.rows, weights[self.columns] * self.strengths, len(self.lengths)
        )
        return term_margins - weights[-2] * self.lengths + weights[-1]

    def transposed_times(self, margin_grads: np.ndarray) -> np.ndarray:
        term_grads = np.bincount(
            self.columns, margin_grads[self.rows] * self.strengths, self.n_terms
        )
        return np.concatenate(
            [term_grads, [-margin_grads @ self.lengths, margin_grads.sum()]]
        )


def _minimise_risk(design: _Design, is_toxic: np.ndarray, prior: float) -> np.ndarray:
    """Fit weights that minimise the L1-regularised risk, where a unit of weight costs ``L1_PENALTY`` false negatives."""
    is_coefficient = np.arange(design.n_terms + 2) <= design.n_terms
    penalty = L1_PENALTY * prior / max(is_toxic.sum(), 1)
    rng = np.random.default_rng(0)

    def gradient(weights: np.ndarray) -> np.ndarray:
        masked = design.thinned(rng)
        return (
            masked.transposed_times(
                non_negative_risk(masked.times(weights), is_toxic, prior)[1]
            )
            + penalty * is_coefficient
        )

    initial_weights = np.where(is_coefficient, 0.0, -2.0)
    return adam(
        gradient,
        initial_weights,
        TRAINING_STEPS,
        rate=0.1,
        floor=np.where(is_coefficient, 0.0, -np.inf),
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 32-bit hashes of all lowercased words and stems, the text index of each, and the word count per text."""
    words = Words.of(pc.utf8_lower(texts), _WORD_BYTE_MASK)
    text_indices = run_indices(words.counts)
    word_lengths = words.ends - words.starts
    stem_indices = [np.flatnonzero(word_lengths > size) for size in STEM_BYTES]
    stems = [
        ~words.span_hashes(words.starts[idx], np.full(len(idx), size))
        for size, idx in zip(STEM_BYTES, stem_indices)
    ]
    terms = np.concatenate([words.hashes(), *stems], dtype=np.int32, casting="unsafe")
    return (
        terms,
        np.concatenate([text_indices, *(text_indices[idx] for idx in stem_indices)]),
        words.counts,
    )


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    """Compute the ``_SAMPLE_SCHEMA`` columns. ``family`` is the shingle MinHash, which near-duplicates usually share."""
    terms, text_indices, n_words = _hash_terms(batch["text"])
    keys, term_counts = np.unique(
        text_indices << 32 | terms.view(np.uint32), return_counts=True
    )
    n_distinct = np.bincount(keys >> 32, minlength=len(batch))
    list_columns = [
        to_lists(values.astype(np.int32), n_distinct) for values in (keys, term_counts)
    ]

    words = Words.of(batch["text"])
    shingles, counts = words.shingles(5)
    min_hashes = np.zeros(len(batch), np.int64)
    min_hashes[counts > 0] = np.minimum.reduceat(
        shingles.view(np.int64), run_offsets(counts[counts > 0])[:-1]
    )
    text_hashes = words.span_hashes(
        words.text_starts[:-1], np.diff(words.text_starts)
    ).view(np.int64)
    return text_hashes, min_hashes, batch["is_toxic"], n_words, *list_columns


def _candidate_terms(sample_df: DataFrame, prior: float) -> np.ndarray:
    """Select terms significantly more frequent in toxic than in unlabelled texts, after deduplicating by ``family``.

    A term must raise the probability of toxicity to at least the square root of the prior. This excludes common words,
    whose small differences become significant in a large sample and which would make the design matrix dense.
    """
    deduplicated_df = sample_df.groupBy("is_toxic", "family").agg(
        F.min_by("terms", "text_hash").alias("terms")
    )
    class_counts = dict(
        sample_df.groupBy("is_toxic").agg(F.count_distinct("family")).collect()
    )
    n_toxic = class_counts.get(True, 0)
    n_unlabelled = class_counts.get(False, 0)
    counts_df = (
        deduplicated_df.select("is_toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.expr("count_if(is_toxic) AS seen"),
            F.expr("count_if(NOT is_toxic) AS elsewhere"),
        )
        .withColumn(
            "expected",
            F.expr(f"{n_toxic} * greatest(elsewhere, 1) / {n_unlabelled + 1}"),
        )
    )
    log_likelihood_ratio = F.expr("seen * ln(seen / expected) - seen + expected")
    candidates_df = counts_df.filter(
        f"seen >= {MIN_EXAMPLES} AND seen * sqrt({prior}D) >= expected"
    )
    significant_df = candidates_df.filter(log_likelihood_ratio >= MIN_EVIDENCE).orderBy(
        log_likelihood_ratio.desc(), "term"
    )
    return np.array([row.term for row in significant_df.collect()], np.int32)


def _filter_sample_terms(sample_df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Keep only each row's terms that are in ``vocabulary``, which may be too large to inline in a SQL statement."""
    make_batch = make_batch_builder(_SAMPLE_SCHEMA)

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        (terms, n_terms), (term_counts, _) = from_lists(batch["terms"]), from_lists(
            batch["uses"]
        )
        keep_mask = pc.is_in(terms, pa.array(vocabulary)).to_numpy(zero_copy_only=False)
        list_columns = [
            to_lists(values[keep_mask], run_sums(keep_mask, n_terms))
            for values in (terms, term_counts)
        ]
        return make_batch([*batch.columns[:-2], *list_columns])

    return sample_df.mapInArrow(
        lambda batches: map(filter_batch, batches), _SAMPLE_SCHEMA
    )
