"""Main-text extraction that learns each site's template from suffix arrays over all its pages.

Parsed pages are packed into shards of a few hundred. A shard's token streams (words and element boundaries) are
concatenated, and a suffix array counts the distinct pages per host that contain each token window. Summing these
counts across shards by 64-bit window hash identifies the tokens in long substrings repeated anywhere on a host.
Blocks covered by this template text are dropped, and runs of unique text are kept. All decisions use host-level
totals, so sharding only bounds task memory. Shards are written once, bucketed by address, and never shuffled again:
only the totals and block selections are shuffled to them.

Repetition cannot detect the template of a host with one or two pages, or unique boilerplate such as comments.
Markup heuristics therefore also remove blocks marked as boilerplate, and blocks outside a declared article or after
the element that contains the site's runs of unique text.
"""

from collections import Counter
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.llm.batches import Columns
from churnmill.llm.html_blocks import ARTICLE
from churnmill.llm.html_shards import Shard, map_shards, pack_pages, with_address
from churnmill.llm.postings import Buckets, Postings
from churnmill.llm.ragged import run_offsets, run_sums, to_lists
from churnmill.llm.suffix_array import count_sharing_pages, window_counts
from churnmill.llm.words import factorize
from churnmill.llm.workspace import Workspace
from churnmill.operators.frames import parallelism
from churnmill.operators.keys import lookup_join

# Maximum pages per shard. Shards of long pages hold fewer.
SHARD_PAGES = 256
# Window hashes are larger than the text, so aggregate and join them in passes, with one pass's shuffle on disk at a time.
HASH_PARTITIONS = 4
# Each bucket aggregates as many windows as this many bytes of compressed text produce.
BUCKET_PACKED_BYTES = 2 * 1024**2

MIN_REPEAT_TOKENS = 8
# A block or slot (DOM path) counts as covered if at least this fraction of its words is repeated.
COVERAGE_THRESHOLD = 0.8
# Within an article body, text is template only if it is on this many pages. Rarer repeats are quotations or duplicates.
SITEWIDE_MIN_SHARE = 0.6
SITEWIDE_MIN_PAGES = 5

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_template_words long"
# Shards that share an address also receive each other's repeated windows, which is harmless.
_REPEATS_SCHEMA = "address int, hashes array<long>, counts array<long>"
_COVERAGE_SCHEMA = "shard long, is_everywhere array<boolean>, key array<long>, repeated array<long>, words array<long>"
_SELECTION_SCHEMA = "shard long, stays array<boolean>, n_template_words array<long>, key array<long>, weight array<long>"


def extract_main_text(pages: DataFrame, shard_pages: int = SHARD_PAGES) -> DataFrame:
    """Extract the article from each full ``html`` page, one block per line in document order.

    Returns one row per input row: ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_words``, the number of
    words removed as repeated template. The result does not depend on ``shard_pages`` or on input partitioning.

    Null or empty html produces empty text. Pages without a parseable host are treated as one site. Duplicate pages
    are counted once, and template removal never empties a page, so duplicates keep their text. Null and duplicate ids
    pass through. Other columns are ignored, and empty input returns an empty result.
    """
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "nvl(string(html), '') AS html",
    )
    normalized = normalized.withColumn(
        "site",
        F.xxhash64(F.lower(F.regexp_extract(F.expr("nvl(url, '')"), _HOST_PATTERN, 1))),
    )
    workspace = Workspace(pages.sparkSession)
    shards = workspace.store_bucketed(
        "shards", pack_pages(normalized, shard_pages), "address", _shard_buckets(pages)
    )
    duplicates = with_address(workspace.store("copies", _copies(shards)))
    parsed = shards.drop("contents", "page_ids", "urls")

    with Workspace(pages.sparkSession) as temp_workspace:
        repeats = _store_repeats(
            workspace.unbucketed("shards").select(parsed.columns),
            duplicates,
            temp_workspace,
        )
        coverage = _store_coverage(parsed, duplicates, repeats, temp_workspace)
        slot_counts = coverage.selectExpr(
            "shard", "inline(arrays_zip(key, repeated, words))"
        )
        selection_inputs = [
            duplicates,
            with_address(coverage.select("shard", "is_everywhere")),
            _shard_totals(slot_counts, temp_workspace, "slots"),
        ]
        selection = workspace.store(
            "choices",
            map_shards(
                parsed.drop("text"), selection_inputs, _select_blocks, _SELECTION_SCHEMA
            ),
        )

    weights = selection.selectExpr("shard", "inline(arrays_zip(key, weight))")
    extraction_inputs = [
        duplicates,
        with_address(selection.drop("key", "weight")),
        _shard_totals(weights, workspace, "weights"),
    ]
    extracted = map_shards(
        shards.drop("contents"),
        extraction_inputs,
        _extract_shard_texts,
        _EXTRACTED_SCHEMA,
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_words"
    )


def _shard_buckets(pages: DataFrame) -> int:
    """Return the bucket count: at least two per input partition, because hashing fills buckets unevenly."""
    return max(
        2 * pages.select().rdd.getNumPartitions(), parallelism(pages.sparkSession)
    )


def _copies(shards: DataFrame) -> DataFrame:
    """Return the indices of pages that duplicate an earlier page on the same host, for each shard that has any."""
    pages = shards.selectExpr(
        "shard", "posexplode(arrays_zip(sites, contents)) AS (place, page)"
    )
    first_seen = pages.groupBy("page.sites", "page.contents").agg(
        F.min(F.struct("shard", "place")).alias("first")
    )
    originals = (
        first_seen.select("first.*")
        .groupBy("shard")
        .agg(F.collect_list("place").alias("originals"))
    )
    duplicates_sql = (
        "array_except(sequence(0, size(sites) - 1), nvl(originals, array())) AS copies"
    )
    return (
        shards.join(originals, "shard", "left")
        .selectExpr("shard", duplicates_sql)
        .filter("size(copies) > 0")
    )


def _store_repeats(
    shards: DataFrame, duplicates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Store ``_REPEATS_SCHEMA`` rows: per address, the hashes and page counts of windows on several pages of a host."""
    n_bytes = shards.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = Buckets(n_bytes // (HASH_PARTITIONS * BUCKET_PACKED_BYTES) + 1)
    texts = lookup_join(
        shards, duplicates.drop("address"), ["shard"], "left"
    ).withColumnRenamed("address", "doc_id")
    for part in range(HASH_PARTITIONS):
        postings = buckets.post(texts, partial(_build_window_postings, part))
        repeats = workspace.store(
            "repeats",
            buckets.reduce(postings, _sum_window_counts, _REPEATS_SCHEMA),
            append=True,
        )
    return repeats


def _store_coverage(
    shards: DataFrame, duplicates: DataFrame, repeats: DataFrame, workspace: Workspace
) -> DataFrame:
    """Store one ``_COVERAGE_SCHEMA`` row per shard, computed from ``repeats`` and each host's distinct page count."""
    sites = lookup_join(
        shards.select("shard", "sites"), duplicates.drop("address"), ["shard"], "left"
    )
    sites = sites.selectExpr(
        "shard", "copies", "posexplode(sites) AS (place, key)"
    ).groupBy("shard", "key")
    sites = sites.agg(
        F.expr(
            "count_if(copies IS NULL OR NOT array_contains(copies, place)) AS n_pages"
        )
    )
    side_inputs = [
        duplicates,
        repeats,
        _shard_totals(workspace.store("sites", sites), workspace, "sizes"),
    ]
    for part in range(HASH_PARTITIONS):
        in_partition = f"pmod(address, {HASH_PARTITIONS}) = {part}"
        part_coverage = map_shards(
            shards.filter(in_partition),
            [df.filter(in_partition) for df in side_inputs],
            _compute_coverage,
            _COVERAGE_SCHEMA,
        )
        coverage = workspace.store("coverage", part_coverage, append=True)
    return coverage


def _build_window_postings(
    part: int, batch: pa.RecordBatch
) -> tuple[Postings, np.ndarray]:
    """Build one posting per shard and window in hash partition ``part``. Ids pack the shard address and page count."""
    chunks = []
    for shard in Shard.each(batch):
        tokens, lengths, _ = shard.tokens()
        # Duplicate pages do not add to the counts, but still emit postings so that their shard receives the totals.
        hashes, counts = window_counts(
            tokens, lengths, MIN_REPEAT_TOKENS, shard.is_original
        )
        in_partition = hashes % HASH_PARTITIONS == part
        chunks.append(
            (
                shard.row["doc_id"].as_py() << 32 | counts[in_partition],
                hashes[in_partition].view(np.uint64),
            )
        )
    ids, hashes = map(np.concatenate, zip(*chunks))
    return Postings(ids, hashes, np.zeros(len(ids), bool)), hashes


def _sum_window_counts(postings: Postings) -> Columns:
    """Sum page counts by window and return each address's multi-page windows as ``_REPEATS_SCHEMA`` rows."""
    codes = factorize(postings.values)[0]
    totals = np.bincount(codes, postings.doc_ids & 0xFFFFFFFF).astype(np.int64)[codes]
    repeats = np.flatnonzero(totals > 1)
    # Sort and deduplicate by (address, window), since several shards at an address may contain the same window.
    repeats = repeats[
        np.unique(
            (postings.doc_ids[repeats] >> 32) * len(codes) + codes[repeats],
            return_index=True,
        )[1]
    ]
    addresses, lengths = np.unique(
        (postings.doc_ids[repeats] >> 32).astype(np.int32), return_counts=True
    )
    return (
        addresses,
        to_lists(postings.values[repeats].view(np.int64), lengths),
        to_lists(totals[repeats], lengths),
    )


def _shard_totals(
    subtotals: DataFrame, workspace: Workspace, table_name: str
) -> DataFrame:
    """Sum ``subtotals`` (one row per ``shard`` and ``key``) by key, and return the ``totals`` for each shard's keys."""
    value_cols = subtotals.drop("shard", "key").columns
    sums = subtotals.groupBy("key").agg(
        *(
            F.sum(F.col(col_name).cast("decimal(38)")).alias(col_name)
            for col_name in value_cols
        )
    )
    joined = lookup_join(
        subtotals.select("shard", "key"),
        workspace.store(table_name, sums),
        ["key"],
        "inner",
    )
    return with_address(
        joined.groupBy("shard").agg(
            F.collect_list(F.struct("key", *value_cols)).alias("totals")
        )
    )


def _lookup_totals(shard: Shard, value_col: str, keys: np.ndarray) -> np.ndarray:
    """Look up the total of ``value_col`` across all shards for each key."""
    totals_by_key = {
        entry["key"]: float(entry[value_col])
        for entry in shard.received("totals").to_pylist()
    }
    return np.array([totals_by_key[key] for key in keys.tolist()])


def _compute_coverage(shard: Shard) -> Columns:
    """Return a ``_COVERAGE_SCHEMA`` row: a site-wide flag per block, and repeated and total word counts per slot."""
    (tokens, lengths, is_word), n_words = shard.tokens(), shard.blocks["n_words"]
    repeats = shard.array("hashes"), shard.array("counts")
    n_pages = count_sharing_pages(tokens, lengths, MIN_REPEAT_TOKENS, repeats)[is_word]
    min_pages = np.maximum(
        SITEWIDE_MIN_PAGES,
        SITEWIDE_MIN_SHARE * _lookup_totals(shard, "n_pages", shard.sites),
    )
    is_sitewide = (
        run_sums(n_pages >= np.repeat(min_pages[shard.page_nos], n_words), n_words)
        >= COVERAGE_THRESHOLD * n_words
    )

    slots, slot_indices = np.unique(shard.slots, return_inverse=True)
    word_counts = [
        counts * shard.is_original[shard.page_nos]
        for counts in (run_sums(n_pages > 1, n_words), n_words)
    ]
    slot_totals = [
        np.bincount(slot_indices, counts).astype(np.int64) for counts in word_counts
    ]
    return [
        [value]
        for value in (shard.row["shard"].as_py(), is_sitewide, slots, *slot_totals)
    ]


def _select_blocks(shard: Shard) -> Columns:
    """Return a ``_SELECTION_SCHEMA`` row: blocks to keep, template word counts per page, and run weights per slot."""
    blocks_per_page = shard.per_page
    page_indices = shard.page_nos
    n_words, is_boilerplate, levels = (
        shard.blocks[name] for name in ("n_words", "is_furniture", "level")
    )
    # A block is template if it appears on most pages, or occupies a slot whose text is nearly always repeated.
    is_covered = _lookup_totals(
        shard, "repeated", shard.slots
    ) >= COVERAGE_THRESHOLD * _lookup_totals(shard, "words", shard.slots)
    is_template = shard.array("is_everywhere") | is_covered & (levels != ARTICLE)

    best_level = np.zeros(len(blocks_per_page), np.int64)
    np.maximum.at(best_level, page_indices, levels * ~is_boilerplate)
    is_eligible = ~is_boilerplate & (levels == best_level[page_indices])

    # A page that would lose all its text, or most of its declared article, is a near-duplicate and keeps that text.
    n_eligible_words = run_sums(n_words * is_eligible, blocks_per_page)
    n_unique_words = run_sums(n_words * (is_eligible & ~is_template), blocks_per_page)
    is_near_duplicate = (n_unique_words == 0) | (best_level == ARTICLE) & (
        2 * n_unique_words < n_eligible_words
    )
    is_template &= ~(is_near_duplicate[page_indices] & is_eligible)

    is_selected = is_eligible & ~is_template
    weights = Counter()
    sizes = shard.blocks["n_chars"] * shard.is_original[page_indices]
    selected_blocks = zip(
        *(column[is_selected].tolist() for column in (page_indices, shard.slots, sizes))
    )
    for (_, slot), run in groupby(selected_blocks, itemgetter(0, 1)):
        weights[slot] += sum(size for *_, size in run) ** 2
    n_template_words = run_sums(n_words * is_template, blocks_per_page)
    return [
        [value]
        for value in (
            shard.row["shard"].as_py(),
            is_selected,
            n_template_words,
            list(weights),
            list(weights.values()),
        )
    ]


def _extract_shard_texts(shard: Shard) -> Columns:
    """Assemble each page's text from its selected blocks and return ``_EXTRACTED_SCHEMA`` rows."""
    texts = shard.texts()
    is_selected = shard.array("stays")
    articles = []
    selected = np.flatnonzero(is_selected)
    weights = _lookup_totals(shard, "weight", shard.slots[is_selected])
    for start, end in pairwise(run_offsets(run_sums(is_selected, shard.per_page))):
        articles.append(
            "\n".join(
                texts[i]
                for i in _trim_trailing_blocks(
                    shard.blocks, selected[start:end], weights[start:end]
                )
            )
        )
    return (
        shard.row["page_ids"].as_py(),
        shard.row["urls"].as_py(),
        articles,
        shard.array("n_template_words"),
    )


def _trim_trailing_blocks(
    blocks: np.ndarray, selected: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """If a page declares no article, drop the blocks after its body container, located by the highest-weight slot."""
    if not len(selected) or blocks["level"][selected[0]] == ARTICLE:
        return selected
    last_body_idx = selected[weights == weights.max()][-1]
    outside_offsets = np.flatnonzero(
        blocks["shared_depth"][last_body_idx + 1 : selected[-1] + 1]
        < blocks["depth"][last_body_idx] - 1
    )
    return (
        selected[selected <= last_body_idx + outside_offsets[0]]
        if len(outside_offsets)
        else selected
    )
