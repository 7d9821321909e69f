"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import functools
import hashlib
import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnmill.llm import pretokenizer, queries
from churnmill.llm.bpe import Codec, Merges, decode_ids, encode_texts
from tests.compare import to_sorted_tuples
from tests.llm.texts import random_text
from tests.rough_data import load_pandas

EDGE_CASE_FRAGMENTS = [
    *"a B é İ Σ ς ß ǅ ́ K 7 ² 字 😀 ' 's 'll . , ! ... < | > </w> <|endoftext|> <|startoftext|> the ing".split(),
    *" \t\n\r\v\0\x1c\x85\xa0    　​﻿",
]


@functools.cache
def tools(path):
    return Codec(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def reference_encode_decode(path, text):
    tokenizer = tools(path)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(
    deadline=None,
    database=None,
    max_examples=300,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_reference(tokenizer_path, texts):
    codec = tools(tokenizer_path)[0]
    ids = codec.encode(pa.array(texts))
    actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True)
    assert list(actual) == [
        reference_encode_decode(tokenizer_path, text) for text in texts
    ]


def test_cache_eviction_does_not_change_encoding(tokenizer_path, monkeypatch):
    monkeypatch.setattr(pretokenizer, "MAX_REMEMBERED_UNITS", 10)
    for text in (random_text(seed, 200, vocabulary=50) for seed in range(3)):
        assert (
            tools(tokenizer_path)[0].encode(pa.array([text]))[0].as_py()
            == reference_encode_decode(tokenizer_path, text)[0]
        )


def test_byte_pairs_are_joinable_only_if_a_token_contains_them(tokenizer_path):
    merges = Merges(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"]
    )
    assert (
        merges.joinable[ord("t"), ord("h")] and not merges.joinable[ord("q"), ord("z")]
    )


def test_edge_case_rows_match_reference(documents, tokenizer_path):
    texts = [
        None,
        "",
        " ",
        "a" * 20_001,
        "theqz" * 3000,
        random_text(0, 60_000),
        "Twice.",
        "Twice.",
    ]
    rows = [*zip([0, 1, 2, 3, 4, 5, 6, 6], texts, strict=True), (None, "no id")]
    encoded = encode_texts(documents(rows), tokenizer_path)
    expected = [
        (doc_id, *reference_encode_decode(tokenizer_path, text))
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in encoded.collect()) == Counter(
        (row[0], *row[1]) for row in expected
    )
    assert Counter(decode_ids(encoded, tokenizer_path).collect()) == Counter(
        row[::2] for row in expected
    )
    assert encode_texts(documents([]), tokenizer_path).count() == 0


def test_null_and_unknown_ids_are_skipped(frame, tokenizer_path):
    df = frame(
        "doc_id long, ids array<int>", [(1, None), (2, [None, -1, 127, 10**6, 300])]
    )
    assert to_sorted_tuples(decode_ids(df, tokenizer_path)) == [
        (1, ""),
        (2, tools(tokenizer_path)[1].decode([127, 300])),
    ]


def test_rejects_unsupported_tokenizer(documents, tokenizer_path, tmp_path):
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        encode_texts(documents([]), str(tmp_path / "other.json"))


def test_round_trip_query_matches_reference_digests(spark, small_dir):
    def compute_digests(doc_id, text):
        ids, decoded = reference_encode_decode(
            pretokenizer.tokenizer_file(queries.TOKENIZER), text
        )
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), decoded)
            ),
        )

    docs = load_pandas(small_dir, "documents")
    assert to_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == sorted(
        map(compute_digests, docs.doc_id, docs.text)
    )
