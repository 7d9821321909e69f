"""Tests for main-text extraction. The sites and pages built here are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnmill.llm import queries
from churnmill.llm.html_blocks import read_blocks
from churnmill.llm.html_extraction import extract_main_text
from churnmill.llm.suffix_array import count_sharing_pages, suffix_array
from churnmill.llm.workspace import Workspace
from churnmill.operators import keys
from tests.compare import to_sorted_tuples
from tests.conftest import get_data_dir
from tests.llm.texts import random_text, word_ngrams, words_of
from tests.plans import get_shuffled_columns
from tests.rough_data import load_pandas


@pytest.fixture
def pages(frame):
    schema = (
        "page_id long, url string, html string, host string, shard string, text string"
    )
    return lambda rows: frame(
        schema, [(*row, "x", "y", "z") for row in rows]
    ).repartition(3)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_suffix_array_matches_brute_force(streams, depth):
    tokens = [token for stream in streams for token in stream]
    order = suffix_array(np.array(tokens, np.int64), depth)[0]
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )

    page_counts = Counter(
        ngram for stream in streams for ngram in set(word_ngrams(stream, depth))
    )
    expected = [
        max(
            (
                page_counts[ngram]
                for ngram in word_ngrams(stream, depth)[
                    max(pos - depth + 1, 0) : pos + 1
                ]
            ),
            default=1,
        )
        for stream in streams
        for pos in range(len(stream))
    ]
    assert (
        count_sharing_pages(
            np.array(tokens, np.int64), np.array(list(map(len, streams))), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P> a\n<b>b</b>c &amp;amp; &#233;&lt;p&gt; <br/>1 < 2",
            ["a bc &amp; é<p>", "1 < 2"],
        ),
        (
            '<script>"</p>"</script><!-- <p>x --><p title="a>b">y<style>z</style></p>',
            ["y"],
        ),
        ('<p>&nbsp;<p>cut <a href="', ["cut"]),
        ('<p>a <span class="ad">buy</span>b<p hidden>c<p>d</div></b>', ["a b", "d"]),
        (
            '<ul><li class="share-link">x<li>y</ul><div id="comments"><article>z</article></div>',
            ["y"],
        ),
        (
            '<form><main>x</main>y</form><div class="has-sidebar">z</div><a href="/">home</a> | <a>up</a>',
            ["x", "z"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=[
        "references",
        "hidden_markup",
        "cut_off",
        "inline_furniture",
        "implied_ends",
        "wrappers",
        "depth",
    ],
)
def test_read_blocks_handles_messy_html(page, texts):
    assert [
        block.text for block in read_blocks(page) if not block.is_furniture
    ] == texts


def test_removes_repeated_template_without_semantic_markup(pages):
    def build_article(page_id):
        quotation = [random_text(7777, 30)] * (page_id % 10 == 0)
        return [
            random_text(page_id, 6),
            random_text(1000 + page_id, 60),
            *quotation,
            "Yes."[: page_id % 5],
        ]

    def build_page(page_id):
        body = "".join(f"<p>{line}</p>" for line in build_article(page_id))
        rotating_banner = (
            f"<section><div>{random_text(5000 + page_id % 4, 12)}</div></section>"
        )
        replies = "".join(
            f"<div><div>{random_text(2000 + 3 * page_id + i, 20)}</div></div>"
            for i in range(page_id % 3)
        )
        return f"<div>Home</div><div>{random_text(9000, 9)}</div>{rotating_banner}<div>{body}<p>{random_text(9001, 15)}</p></div>{replies}"

    rows = [
        (page_id, f"https://Big.example:80/{page_id}", build_page(page_id))
        for page_id in range(300)
    ]
    result = extract_main_text(
        pages([*rows, (999, "http://lone.example", build_page(0))]), shard_pages=100
    ).collect()
    texts = {row.page_id: row.text for row in result}
    assert random_text(9000, 9) in texts.pop(999)
    assert texts == {
        page_id: "\n".join(filter(None, build_article(page_id)))
        for page_id in range(300)
    }
    assert {row.n_template_words for row in result} == {0, 37}


@pytest.mark.parametrize("shard_pages", [1, 7, 1000])
def test_extraction_uses_host_level_statistics_for_any_shard_size(pages, shard_pages):
    cases = []
    for i in range(60):
        body = random_text(i, 40)
        sidebar = random_text(5000 + i // 2, 12)
        # Each sidebar has exactly one duplicate, which rarely lands in the same shard when shards are small.
        cases.append(
            ("boxes", f"<section>{sidebar}</section><div><p>{body}</div>", body, 12)
        )
    cases += [cases[0]] * 5
    # Text does not count as boilerplate just because it appears on another host or in duplicate pages with different markup.
    cases += [
        (
            "lone",
            f"<!-- {variant} -->{cases[0][1]}",
            f"{random_text(5000, 12)}\n{random_text(0, 40)}",
            0,
        )
        for variant in range(6)
    ]
    for i in range(10):
        body = random_text(100 + i, 60)
        promo = random_text(6000, 12) * (i < 6)
        quotation = random_text(6001, 12) * (i > 4)
        text = f"{body}\n{quotation}".strip()
        cases.append(
            (
                "plugs",
                f"<article><p>{promo}<p>{body}<p>{quotation}</article>",
                text,
                12 * (i < 6),
            )
        )
        # One reply is longer than its page's body, so the body can only be identified from the host's other pages.
        body = random_text(200 + i, 60 if i else 10)
        reply = random_text(300 + i, 10 if i else 50)
        cases.append(
            (
                "replies",
                f"<div><p>{body}</div><section><div>{reply}</div></section>",
                body,
                0,
            )
        )

    rows = [
        (page_id, f"https://{host}.example/{page_id}", page)
        for page_id, (host, page, *_) in enumerate(cases)
    ]
    result = (
        extract_main_text(pages(rows), shard_pages)
        .select("page_id", "text", "n_template_words")
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (page_id, *case[2:]) for page_id, case in enumerate(cases)
    ]


def test_duplicate_pages_keep_article_and_edge_case_rows_are_preserved(pages):
    article = random_text(0, 80)
    long_text = random_text(1, 200_000)
    rows = [
        (
            page_id,
            "//a.example/",
            f"<nav>x</nav><article><p>{article}<p>{page_id}</article>",
        )
        for page_id in range(8)
    ]
    rows += [
        (10, None, f"<p>{article}"),
        (10, None, f"<p>{article}"),
        (11, "?", None),
        (12, "", ""),
        (None, "b/", long_text),
    ]
    expected = [
        *((page_id, f"{article}\n{page_id}") for page_id in range(8)),
        *[(10, article)] * 2,
        (11, ""),
        (12, ""),
    ]
    result = extract_main_text(pages(rows)).collect()
    assert Counter((row.page_id, row.text) for row in result) == Counter(
        [*expected, (None, long_text)]
    )
    assert all(row.n_chars == len(row.text) for row in result)
    assert extract_main_text(pages([])).count() == 0


def test_never_shuffles_parsed_pages_and_shuffles_hashes_once(pages, monkeypatch):
    shuffles_by_step = []
    original_store = Workspace.store

    def store_spy(workspace, name, df, append=False):
        shuffles_by_step.append(get_shuffled_columns(df))
        return original_store(workspace, name, df, append)

    monkeypatch.setattr(Workspace, "store", store_spy)
    rows = [
        (
            i,
            "//a.example/",
            f"<section>{random_text(9000, 12)}</section><p>{random_text(i, 40)}",
        )
        for i in range(30)
    ]
    result_df = extract_main_text(pages(rows), shard_pages=1)
    shuffles_by_step.append(get_shuffled_columns(result_df))
    assert to_sorted_tuples(result_df.select("page_id", "text")) == [
        (i, random_text(i, 40)) for i in range(30)
    ]
    assert not any(
        {"text", "layout"} & columns
        for shuffles in shuffles_by_step
        for columns in shuffles
    )
    assert (
        max(
            sum("hashes" in columns for columns in shuffles)
            for shuffles in shuffles_by_step
        )
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [keys.MAX_BROADCAST_BYTES, 0])
def test_preserves_rows_in_shards_without_blocks_or_repeated_text(
    pages, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [None, "", "Short.", random_text(0, 30), random_text(1, 30)] * 6
    rows = [
        (i % 7 or None, "//a.example/" if i % 2 else None, text)
        for i, text in enumerate(texts)
    ]
    result = extract_main_text(pages(rows), shard_pages=1).drop("n_chars").collect()
    assert Counter(map(tuple, result)) == Counter(
        (page_id, url, text or "", 0) for page_id, url, text in rows
    )


def declared_article(page):
    blocks = re.split(
        "</?(?:p|h1|br|b)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        " ".join(words_of(html.unescape(block))) for block in blocks if block.strip()
    )


def test_extracts_large_site_without_semantic_markup(pages):
    pages_pdf = load_pandas(get_data_dir("sf0.1"), "pages")
    hosts = pages_pdf.url.str.split("/").str[2]
    site_pdf = pages_pdf[hosts == hosts.mode()[0]].sort_values("page_id")
    generic_html = site_pdf.html.str.replace(
        r"<(/?)(?:nav|article|footer)>", r"<\1section>", regex=True
    )
    generic_html = generic_html.str.replace(r'</?a\b[^>]*>| class="ad"', "", regex=True)
    result_pdf = (
        extract_main_text(
            pages(zip(site_pdf.page_id, site_pdf.url, generic_html, strict=True))
        )
        .toPandas()
        .sort_values("page_id")
    )
    assert (
        result_pdf.text.to_numpy() == site_pdf.html.map(declared_article)
    ).mean() > 0.95


def test_query_returns_article_for_each_page(spark, medium_dir):
    pages_pdf = load_pandas(medium_dir, "pages")
    expected = sorted(
        zip(
            pages_pdf.page_id,
            pages_pdf.url,
            map(declared_article, pages_pdf.html),
            strict=True,
        )
    )
    assert (
        to_sorted_tuples(
            queries.page_texts(spark, medium_dir).select("page_id", "url", "text")
        )
        == expected
    )
