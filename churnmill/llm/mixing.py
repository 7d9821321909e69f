"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each source's target is split into full passes and a remaining budget, which is filled by sampling the documents
whose hash is below a threshold. The threshold is found from a histogram of sizes by source and hash bucket; only
the boundary bucket, where the cumulative size crosses the budget, is refined with a further histogram. Samples
are nested: for a given seed, a larger budget selects a superset of what a smaller one selects.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from churnmill.llm.words import WORD_PATTERN
from churnmill.llm.workspace import Workspace
from churnmill.operators.frames import collect_bounded, create_small_dataframe

MAX_SOURCES = 1_000_000
MAX_PASSES = 3
SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix containing ``share`` times the total word count.

    ``weights`` is either a mapping from ``source`` to weight (defaulting to 0), or a sequence assigned cyclically
    to the sources in code point order, nulls last. Each target is capped at ``max_passes`` times its source's
    size, and the excess is redistributed by weight. Documents are never split, so a source deviates from its
    target by at most half a document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (words sampled). The result is deterministic given the rows and the seed.

    A null text has size 0, and a null source is treated as its own source. Rows with the same source, id (null or
    not) and text all count towards the size and are sampled together. Other columns are ignored, and empty input
    produces an empty result. Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    sizes = Workspace(docs.sparkSession).store("sizes", _document_sizes(docs, seed))
    plan = _with_copy_counts(sizes, _compute_quotas(sizes, weights, share, max_passes))
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, preserving all columns. No text is shuffled."""
    with Workspace(docs.sparkSession) as workspace:
        quotas = _compute_quotas(
            workspace.store("sizes", _document_sizes(docs, seed)),
            weights,
            share,
            max_passes,
        )
    rows = _with_copy_counts(
        docs.select(*_sampling_columns(seed), F.struct("*").alias("row")), quotas
    )
    return rows.select("row", F.expr("explode(array_repeat(0, int(copies)))")).select(
        "row.*"
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_passes: int
) -> list[Fraction]:
    """Allocate a budget by weight, capping each target at ``max_passes`` times its size.

    Any budget beyond the combined caps is left unallocated.
    """
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _sampling_columns(seed: int) -> list[Column]:
    sampling_hash = F.expr(
        f"shiftrightunsigned(xxhash64({int(seed)}L, doc_id, string(text)), {64 - SAMPLING_HASH_BITS}) AS draw"
    )
    return [F.expr("string(source) AS source"), sampling_hash]


def _document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    n_words = F.coalesce(
        F.regexp_count(F.expr("string(text)"), F.lit(WORD_PATTERN)), F.lit(0)
    )
    return docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        *_sampling_columns(seed),
        n_words.cast("long").alias("size"),
    )


def _join_by_source(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Broadcast join a lookup table keyed by ``of_source``. It has one row per source, so at most ``MAX_SOURCES``."""
    return rows.join(F.broadcast(lookup), F.expr("source <=> of_source")).drop(
        "of_source"
    )


def _with_copy_counts(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    return _join_by_source(rows, quotas).withColumn(
        "copies", F.expr("passes + int(draw < threshold)")
    )


def _compute_quotas(
    sizes: DataFrame, weights: Weights, share: float, max_passes: int
) -> DataFrame:
    """Compute each source's size, target, number of full passes and hash threshold for one extra copy."""
    totals = dict(
        collect_bounded(
            sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(totals, key=lambda source: (source is None, source))
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    if min([share, max_passes, *source_weights.values()]) < 0:
        raise ValueError(
            "weights, the share and the number of passes must not be negative"
        )

    budget = Fraction(share) * sum(totals.values())
    allocations = capped_targets(
        [totals[s] for s in sources],
        [source_weights.get(s, 0) for s in sources],
        budget,
        max_passes,
    )
    targets = dict(zip(sources, allocations))
    passes = {source: targets[source] // max(totals[source], 1) for source in sources}
    thresholds = _find_sampling_thresholds(
        sizes,
        {
            source: targets[source] - passes[source] * totals[source]
            for source in sources
        },
    )
    rows = [
        (s, totals[s], float(targets[s]), passes[s], thresholds.get(s, 0))
        for s in sources
    ]
    schema = (
        "of_source string, source_size long, target double, passes long, threshold long"
    )
    return create_small_dataframe(sizes.sparkSession, rows, schema)


def _find_sampling_thresholds(
    sizes: DataFrame, budgets: Mapping[str | None, Fraction]
) -> dict[str | None, int]:
    """For each source with a non-zero budget, find the hash threshold whose sample size is closest to that budget."""
    thresholds = {}
    boundaries = {source: (0, budget) for source, budget in budgets.items() if budget}
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        if not boundaries:
            break
        for row in _boundary_buckets(sizes, boundaries, shift):
            remaining_budget = boundaries.pop(row.source)[1] - row.below
            if row.lowest == row.highest:
                thresholds[row.source] = row.lowest + (
                    2 * remaining_budget >= row.words
                )
            else:
                boundaries[row.source] = (row.bucket, remaining_budget)
    return thresholds


def _boundary_buckets(
    sizes: DataFrame, boundaries: Mapping[str | None, tuple[int, Fraction]], shift: int
) -> list[Row]:
    """Split each source's boundary bucket by the next hash bits and collect the sub-bucket that crosses its budget."""
    rows = [
        (source, bucket, int(remaining_budget))
        for source, (bucket, remaining_budget) in boundaries.items()
    ]
    joined = _join_by_source(
        sizes,
        create_small_dataframe(
            sizes.sparkSession, rows, "of_source string, parent long, budget long"
        ),
    )
    histogram = (
        joined.filter(f"shiftright(draw, {shift + BUCKET_BITS}) = parent")
        .groupBy("source", "budget", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    words_before = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("words")
    return (
        histogram.withColumn("below", words_before)
        .filter("below <= budget AND budget < below + words")
        .collect()
    )
