"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two sets can only be similar if their short prefixes overlap.

1. Deduplicate documents with identical shingle sets into one equivalence class.
2. Count shingles across all documents. Prune sets whose prefix contains only exclusive shingles (those that occur
   in no other document). This removes most sets.
3. Sort the shingles of each remaining set by their frequency among those sets. Exclusive shingles cannot match, so
   they only count towards the prefix length. Group sets with the same size and prefix.
4. Partition the groups into bounded-size blocks by minimum prefix hash, which near-duplicates usually share. Join
   on prefix shingles to find candidate block pairs; document pairs are never materialised as rows.
5. For each block pair, a task filters the group pairs, expands the candidates to their members and verifies
   those. It returns link counts and a spanning forest, which is used to compute the connected components.

Shingles are compared by 64-bit hashes, and whole sets by their size and a 64-bit digest.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import (
    Columns,
    make_batch_builder,
    select_id_and_text,
    map_texts,
)
from churnmill.llm.components import connected_components
from churnmill.llm.postings import BLOCK_SCHEMA, Buckets, Postings
from churnmill.llm.prefix_groups import Block, link_blocks
from churnmill.llm.ragged import run_indices, run_sums, to_lists
from churnmill.llm.words import Words, distinct_per_run, factorize, mix64
from churnmill.llm.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Target number of sets per block. Blocks hold fewer when sets exceed SET_SHINGLES shingles.
BLOCK_SETS = 128
SET_SHINGLES = 800
# Maximum Bloom filter size in 64-bit words. As the filter saturates, more false positives reach the exact join.
MAX_FILTER_WORDS = 4 * 1024**2

_LINKS_SCHEMA = "node long, root long, n_links long"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link documents whose word shingle sets (ASCII-lowercased) have a Jaccard similarity of at least ``similarity``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents it links to, including exact duplicates).

    A text shorter than ``shingle_words`` words forms a single shingle. Null texts and texts without words have no
    links. The threshold is inclusive. Duplicate ids are resolved by keeping the text with the most shingles, and
    rows with a null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    result_workspace = Workspace(docs.sparkSession)

    signatures = result_workspace.store("members", _signatures(texts, shingle_words))
    classes = signatures.where("size > 0").groupBy("size", "digest")
    classes = classes.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    classes = result_workspace.store("classes", classes)
    with Workspace(docs.sparkSession) as workspace:
        pruned = signatures.where("NOT is_ambiguous").join(
            _count_exclusive_shingles(texts, shingle_words), "doc_id"
        )
        pruned = pruned.where(
            F.col("n_private") >= _prefix_length(threshold)
        ).selectExpr("doc_id AS node")
        candidate_classes = workspace.store(
            "open", classes.join(pruned, "node", "left_anti")
        )
        shingle_sets = workspace.store(
            "sets", _shingle_sets(texts, candidate_classes, shingle_words)
        )
        prefixed_sets = workspace.store(
            "ordered", _with_prefixes(shingle_sets, candidate_classes, threshold)
        )
        blocks = workspace.store("blocks", _blocks(prefixed_sets, block_sets))
        links = workspace.store(
            "links",
            _verify_candidates(
                blocks, _candidate_block_pairs(blocks, threshold), threshold
            ),
        )
        roots = connected_components(links.select("node", "root"), workspace)
        linked_nodes = (
            links.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots, "node", "left")
        )
        linked_nodes = result_workspace.store("linked", linked_nodes)

    return signatures.join(
        classes.join(linked_nodes, "node", "left"), ["size", "digest"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, node, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the rows with the minimum id in each connected component, preserving all columns and rows with null ids."""
    duplicate_ids = (
        jaccard_join(docs, shingle_words, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _prefix_length(threshold: Fraction) -> Column:
    """Return the prefix length for a set's ``size``: the number of its shingles a match may lack, plus one."""
    return F.expr(
        f"(size * {threshold.denominator - threshold.numerator}) DIV {threshold.denominator} + 1"
    )


def _compute_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their count and an order-independent digest."""
    shingles, counts = Words.of(pc.ascii_lower(texts)).shingles(shingle_words)
    shingles, sizes = distinct_per_run(shingles, run_indices(counts), len(texts))
    return (
        shingles.view(np.int64),
        sizes,
        run_sums(mix64(shingles), sizes).view(np.int64),
    )


def _signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the shingle set ``size`` and ``digest`` per id, flagging ids whose rows have conflicting digests."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_compute_shingles(batch["text"], shingle_words)[1:]

    grouped = map_texts(
        texts, compute_signatures, "doc_id long, size long, digest long"
    ).groupBy("doc_id")
    deduped = grouped.agg(
        F.expr("max(struct(size, digest)) AS own"),
        F.expr("min(digest) < max(digest) AS is_ambiguous"),
    )
    return deduped.select("doc_id", "own.*", "is_ambiguous")


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles that occur only in each document as ``n_private``. May slightly undercount.

    Each batch slice emits one posting per distinct shingle, flagged if it occurs in several of the slice's
    documents. A 32-bit hash is enough within a bucket: a collision only makes an exclusive shingle look shared,
    which cannot cause a missed link.
    """
    buckets = Buckets.for_texts(texts)

    def build_postings(batch: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
        shingles, counts = Words.of(pc.ascii_lower(batch["text"])).shingles(
            shingle_words
        )
        doc_ids, (codes, first_indices) = np.repeat(
            batch["doc_id"].to_numpy(), counts
        ), factorize(shingles)
        first_doc_ids = doc_ids[first_indices]
        distinct_shingles = shingles[first_indices]
        is_shared = (
            np.bincount(
                codes[doc_ids != first_doc_ids[codes]], minlength=len(first_indices)
            )
            > 0
        )
        return (
            Postings(
                first_doc_ids, (distinct_shingles >> 32).astype(np.uint32), is_shared
            ),
            distinct_shingles,
        )

    def count_exclusive(postings: Postings) -> Columns:
        is_exclusive = ~(
            postings.marks | pd.Index(postings.values).duplicated(keep=False)
        )
        doc_ids, counts = np.unique(postings.doc_ids[is_exclusive], return_counts=True)
        return buckets.pack(
            Postings(doc_ids, counts.astype(np.uint32), np.zeros(len(counts), bool)),
            doc_ids,
        )

    def sum_counts(postings: Postings) -> Columns:
        codes, doc_ids = pd.factorize(postings.doc_ids)
        return doc_ids, np.bincount(codes, postings.values).astype(np.int64)

    partial_counts = buckets.reduce(
        buckets.post(texts, build_postings), count_exclusive, BLOCK_SCHEMA
    )
    return buckets.reduce(partial_counts, sum_counts, "doc_id long, n_private long")


def _shingle_sets(
    texts: DataFrame, classes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the ``shingles`` of each equivalence class from the text of its representative ``node``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, sizes, digests = _compute_shingles(batch["text"], shingle_words)
        matches_digest = digests == batch["digest"].to_numpy()
        return batch["node"].filter(matches_digest), to_lists(shingles, sizes).filter(
            matches_digest
        )

    class_texts = _apply_bloom_filter(texts.toDF("node", "text"), classes).join(
        classes.select("node", "digest"), "node"
    )
    return map_texts(class_texts, shingle_batch, "node long, shingles array<long>")


def _apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Bloom-filter ``df`` to the ``node`` values in ``keys`` to reduce shuffle size. May keep false positives."""
    word_index = F.expr(
        f"pmod(xxhash64(node), {min(keys.count() // 4 + 1, MAX_FILTER_WORDS)})"
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash(node, {probe}))" for probe in range(3))
    )
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        mask.bitwiseAND(F.col("bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _with_prefixes(
    shingle_sets: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each class's ``shared`` shingles, rarest first, and the subset that falls within its ``prefix``."""
    postings = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count().where("count > 1")
    # Rank by log2 of the count so that near-duplicates get the same order even if each lacks a few shingles.
    # Rebalance so the join does not reuse the aggregate's partitioning, which lets Spark split a skewed key.
    ranks = counts.selectExpr("shingle", "tinyint(log2(count)) AS rank").hint(
        "rebalance"
    )
    ranked = postings.join(ranks, "shingle").repartition("node").groupBy("node")
    shared = ranked.agg(
        F.expr("sort_array(collect_list(struct(rank, shingle))).shingle AS shared")
    )
    shared = classes.join(
        shared.withColumn("shared", F.array_distinct("shared")), "node"
    )
    n_indexed = _prefix_length(threshold) - (F.col("size") - F.size("shared"))
    return shared.where(n_indexed > 0).withColumn(
        "prefix", F.slice("shared", 1, n_indexed.cast("int"))
    )


def _blocks(prefixed_sets: DataFrame, block_sets: int) -> DataFrame:
    """Build one row per ``block`` with its ``groups``, salting skewed ``anchor`` keys across several blocks."""
    keyed = prefixed_sets.withColumn("anchor", F.array_min("prefix"))
    load = F.sum(F.greatest("size", F.lit(SET_SHINGLES))) / (block_sets * SET_SHINGLES)
    skewed_keys = (
        keyed.groupBy("anchor")
        .agg(F.ceil(load).alias("parts"))
        .where("parts > 1")
        .hint("rebalance")
    )
    salted = keyed.join(skewed_keys, "anchor", "left").withColumn(
        "part", F.expr("pmod(xxhash64(node), nvl(parts, 1))")
    )
    groups = (
        salted.repartition("anchor", "part")
        .groupBy("anchor", "part", "size", "prefix")
        .agg(F.expr("collect_list(struct(node, copies, shared)) AS members"))
    )
    blocks = groups.groupBy("anchor", "part").agg(
        F.expr("collect_list(struct(size, prefix, members)) AS groups"),
        F.expr("sum(size * size(members)) AS load"),
    )
    return blocks.selectExpr("struct(load, anchor, part) AS block", "groups")


def _candidate_block_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find (``smaller``, ``block``) pairs of blocks that share a prefix shingle and pass the positional filter."""
    groups = blocks.selectExpr(
        "block", "inline(arrays_zip(groups.size, groups.prefix)) AS (size, prefix)"
    )
    postings = groups.selectExpr(
        "block",
        "size",
        "size(prefix) AS n_indexed",
        "posexplode(prefix) AS (place, shingle)",
    )
    remaining = (
        F.col("size")
        - (_prefix_length(threshold) - F.col("n_indexed"))
        - F.col("place")
    )
    index = postings.groupBy("shingle", "block").agg(
        F.min("size").alias("size"), F.max(remaining).alias("remaining")
    )
    # Positional filter: from the first common shingle on, both sets need enough shingles to reach the minimum overlap.
    numerator = threshold.numerator
    denominator = threshold.denominator
    can_link = f"least(remaining, other_remaining) * {numerator + denominator} >= (size + other_size) * {numerator}"
    pairs = index.join(
        index.toDF("shingle", "smaller", "other_size", "other_remaining"), "shingle"
    )
    return (
        pairs.where(f"smaller < block AND {can_link}")
        .select("smaller", "block")
        .distinct()
    )


def _verify_candidates(
    blocks: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidates within each block and across each block pair, returning ``_LINKS_SCHEMA`` rows."""
    make_batch = make_batch_builder(_LINKS_SCHEMA)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link_blocks(
                    Block.of(left.values),
                    Block.of(right.values) if right.is_valid else None,
                    threshold,
                )
                for left, right in zip(batch["groups"], batch["other_groups"])
            ]
            yield make_batch(map(np.concatenate, zip(*links)))

    # Only the smaller block of a pair is shuffled once per pair.
    comparisons = pairs.join(blocks.toDF("smaller", "other_groups"), "smaller").select(
        "block", "other_groups"
    )
    comparisons = comparisons.unionByName(
        blocks.select("block"), allowMissingColumns=True
    )
    return (
        comparisons.join(blocks, "block")
        .select("groups", "other_groups")
        .mapInArrow(verify_batches, _LINKS_SCHEMA)
    )
