"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import pytest

from churnmill.llm import queries
from churnmill.llm.components import connected_components
from churnmill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from churnmill.llm.workspace import Workspace
from tests.compare import to_sorted_tuples
from tests.llm.texts import reference_components, random_text
from tests.rough_data import load_pandas


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(40)}"] * rng.randrange(
            2
        )
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "similarity", "block_sets"), [(3, "0.9", 512), (2, "0.7", 8)]
)
def test_components_and_edge_counts_match_brute_force(
    documents, width, similarity, block_sets
):
    chain_words = random_text(1, 160).split()
    long_text = random_text(2, 30_000)
    texts = [
        apply_random_edits(random_text(0, 120), seed, seed % 6) for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 80, 3)]
    texts += [random_text(seed, seed % 14, vocabulary=3) for seed in range(120)]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 50),
        None,
        "",
        " ",
        "One",
        "oNE\n",
        "É",
        "é",
        *[random_text(3, 50)] * 100,
    ]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts)
    )
    result_df = jaccard_join(
        documents(texts_by_id.items()), width, float(similarity), block_sets
    )
    assert to_sorted_tuples(result_df) == reference_components(
        texts_by_id, width, similarity
    )


def test_threshold_is_inclusive_and_doc_ids_are_deduplicated(documents):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (3, "a b c"),
        (2, "a b c d"),
        (1, "p q r"),
        (None, "a b c d e"),
    ]
    assert to_sorted_tuples(jaccard_join(documents(rows), 1, 0.8)) == [
        (1, 5, 1, 1),
        (2, 4, 1, 1),
        (3, 3, 3, 0),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(documents):
    docs_df = documents(
        [
            (7, random_text(0, 99)),
            (5, random_text(0, 100)),
            (6, None),
            (8, None),
            (None, random_text(0, 100)),
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and {
        row.doc_id for row in deduped_df.collect()
    } == {5, 6, 8, None}


def test_empty_input_returns_no_rows(documents):
    assert jaccard_join(documents([])).count() == 0


def test_path_and_star_graphs_each_form_one_component(spark, frame):
    path = random.Random(0).sample(range(40), 40)
    edges_df = frame(
        "node long, root long",
        [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200))],
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 200), 500]
    ]
    assert (
        to_sorted_tuples(connected_components(edges_df, Workspace(spark))) == expected
    )


def test_query_matches_brute_force(spark, medium_dir):
    texts = load_pandas(medium_dir, "documents").set_index("doc_id").text.to_dict()
    assert to_sorted_tuples(
        queries.jaccard_components(spark, medium_dir)
    ) == reference_components(texts, 3, "0.9")
