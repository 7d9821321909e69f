"""Tests for multi-index hashing against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from churnmill.llm import neighbours, queries
from churnmill.llm.multi_index import SubstringTables, hamming
from churnmill.llm.neighbours import NeighbourIndex
from tests.compare import to_sorted_tuples
from tests.rough_data import load_pandas

SCHEMA = (
    "vec_id long, embedding array<double>, vector string, code string, score string"
)


@pytest.fixture
def embeddings(frame):
    return lambda rows: frame(
        SCHEMA, [(*row, "x", "y", "z") for row in rows]
    ).repartition(3)


def recall(result_pdf, vectors):
    hits = []
    for query_id, matches in result_pdf.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        np.testing.assert_allclose(matches.score, distances[matches.vec_id], rtol=1e-12)
        assert (
            list(matches["rank"]) == list(range(1, 11))
            and matches.score.is_monotonic_increasing
        )
        hits += list(distances[matches.vec_id] <= np.sort(distances)[9])
    return np.mean(hits)


@pytest.mark.parametrize("at_least", [1, 30, 499, 600])
def test_probing_finds_all_codes_within_hamming_radius(at_least):
    codes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (500, 2))
    codes[:20] = codes[0] ^ np.arange(20)[:, None]
    tables = SubstringTables(codes)
    for code in (codes[0], ~codes[99]):
        distances = hamming(codes, code)
        radius = np.sort(distances)[:at_least][-1]
        assert np.array_equal(
            tables.nearest(code, at_least), np.flatnonzero(distances <= radius)
        )


def test_early_termination_finds_codes_with_evenly_spread_bit_differences():
    # Code d has d bits set, distributed round-robin over its four substrings: the worst case, which probing reaches last.
    bit_counts = (np.arange(65)[:, None] + np.arange(3, -1, -1)) // 4
    codes = np.repeat(((1 << bit_counts) - 1).astype(np.uint16), 2, axis=0)
    codes[::2] = codes[::2, ::-1]
    tables = SubstringTables(codes.view(np.int64))
    for distance in range(65):
        assert np.array_equal(
            tables.nearest(np.zeros(1, np.int64), 2 * distance + 1),
            np.arange(2 * distance + 2),
        )


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven_lengths"])
def test_recall_holds_across_multiple_shards_and_blocks(embeddings, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 80)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 24))
    if shape == "clustered":
        vectors += 100 + 8 * rng.normal(size=(12, 24))[rng.integers(0, 12, 4000)]
        vectors[::3] = vectors[0]
    if shape == "uneven_lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    embeddings_df = embeddings(enumerate(vectors.tolist()))
    index = NeighbourIndex.build(embeddings_df, sample_rows=1000)
    result_pdf = index.search(
        embeddings_df.where("vec_id % 20 = 0"), shard_rows=1500
    ).toPandas()
    assert result_pdf.query_id.nunique() == 200 and recall(result_pdf, vectors) >= 0.95
    assert shape == "uneven_lengths" or index.shortlist_share(10, 0.98) < 0.15


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(embeddings):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = embeddings([*rows, *enumerate(invalid_vectors, 10)])
    assert to_sorted_tuples(
        NeighbourIndex.build(embeddings_df).search(embeddings_df.where("vec_id != 3"))
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [3.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(embeddings, rows):
    assert NeighbourIndex.build(embeddings(rows)).search(embeddings(rows)).count() == 0


def test_query_recall_is_at_least_90_percent(spark, medium_dir):
    vectors = np.stack(
        load_pandas(medium_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    result_pdf = queries.nearest_neighbours(spark, medium_dir).toPandas()
    assert (
        set(result_pdf.query_id) == set(range(0, len(vectors), 100))
        and recall(result_pdf, vectors) >= 0.9
    )
