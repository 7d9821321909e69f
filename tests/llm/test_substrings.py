"""Tests for substring deduplication against a reference that maps each n-gram to the smallest doc_id containing it."""

from collections import Counter

from churnmill.llm import queries
from churnmill.llm.postings import Buckets
from churnmill.llm.statements import SUBSTRING_DEDUP_SQL
from churnmill.llm.substrings import remove_duplicate_spans, deduplicate_substrings
from tests.compare import assert_same_rows, to_sorted_tuples, run_sql
from tests.llm.texts import CLASHING_NAMES, random_text, word_ngrams, words_of


def reference_dedup(rows, ngram_size):
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram |= dict.fromkeys(
            word_ngrams(words_of(text), ngram_size), doc_id
        )
    for doc_id, text in rows:
        words = words_of(text)
        ngrams = enumerate(word_ngrams(words, ngram_size) if doc_id is not None else [])
        removed_positions = {
            start + offset
            for start, ngram in ngrams
            if min_id_by_ngram[ngram] < doc_id
            for offset in range(ngram_size)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def test_edge_cases_and_frequent_passage_match_brute_force(documents):
    frequent_passage = random_text(0, 30)
    long_text = random_text(1, 400_000)
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 40, vocabulary=4)} {frequent_passage * (doc_id % 3 == 0)}",
        )
        for doc_id in range(-20, 130)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, "w1 w2"),
        (None, frequent_passage),
        (None, None),
    ]
    rows += [
        (204, random_text(2, 9)),
        (204, random_text(2, 9)),
        (204, f"{frequent_passage} x"),
        (205, long_text),
        (2**62, f"y {long_text[-5000:]} z"),
    ]
    result = remove_duplicate_spans(documents(rows), 6, Buckets(5, fan_out=3)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in result
    )
    assert actual == Counter(reference_dedup(rows, 6))


def test_merges_ngrams_into_maximal_spans_and_preserves_other_whitespace(documents):
    texts = [
        "a b c d . e f g",
        " x\ta  b\nc d e f g  y\n\nz a b c \n",
        "a b c\nrest é\n",
        "A b c",
        "p q r p q r",
        None,
    ]
    assert to_sorted_tuples(
        remove_duplicate_spans(documents(enumerate(texts)), 3).select(
            "doc_id", "text", "removed"
        )
    ) == [
        (0, texts[0], []),
        (1, " x\ty\n\nz", [(1, 8), (10, 13)]),
        (2, "rest é\n", [(0, 3)]),
        (3, "A b c", []),
        (4, "p q r p q r", []),
        (5, None, []),
    ]


def test_deduplication_preserves_columns_and_drops_only_fully_duplicated_rows(
    documents,
):
    docs_df = documents([(1, "a b"), (2, " a b "), (3, "a b c"), (4, ""), (5, None)])
    deduped_df = deduplicate_substrings(docs_df, 2)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df) == [
        (*row, *CLASHING_NAMES) for row in [(1, "a b"), (3, "c"), (4, ""), (5, None)]
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_duplicate_spans(documents([])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.substring_dedup(spark, small_dir),
        run_sql(SUBSTRING_DEDUP_SQL, small_dir),
    )
