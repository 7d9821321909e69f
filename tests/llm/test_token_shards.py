"""Tests for token shards against reference token IDs from the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from churnmill.llm import queries
from churnmill.llm.pretokenizer import tokenizer_file
from churnmill.llm.token_shards import TokenShards
from churnmill.llm.wavelet import BLOCK_BITS, CHUNK_SIZE, WaveletMatrix
from tests.compare import to_sorted_tuples
from tests.llm.texts import random_text
from tests.rough_data import load_pandas


def reference_token_stream(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
    ]


@pytest.mark.parametrize("length", [1, BLOCK_BITS, 2 * CHUNK_SIZE + 5])
@pytest.mark.parametrize("n_ids", [1, 2, 256, 257, 100_000])
def test_wavelet_matrix_queries_match_source_array(length, n_ids):
    ids = np.random.default_rng(0).integers(0, n_ids, length)
    matrix = WaveletMatrix.of(ids)
    positions = np.arange(length)[::-7]
    assert np.array_equal(matrix.to_array(), ids) and np.array_equal(
        matrix.access(positions), ids[positions]
    )
    for token_id in (-1, 0, int(ids[-1]), n_ids, 2**40):
        assert matrix.count(token_id) == (ids == token_id).sum()
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )


def test_edge_case_rows_round_trip_in_order_and_are_searchable(documents, tmp_path):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 40, vocabulary=20))
        for doc_id in range(-50, 150)
    ]
    rows += [
        (200, None),
        (201, random_text(0, 20_000)),
        (202, "Twice."),
        (202, "Twice."),
        (None, "no id"),
    ]
    shards = TokenShards.write(
        documents(rows),
        str(tmp_path),
        tokenizer_file(queries.TOKENIZER),
        1,
        shard_tokens=2000,
    )
    expected = reference_token_stream(rows)
    stream = [
        (doc_id, offset, token_id)
        for doc_id, _, _, ids in expected
        for offset, token_id in enumerate(ids)
    ]
    assert sorted(shards.documents().collect(), key=lambda row: row.start) == expected
    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 4

    positions = [0, 1999, 2000, 7777, len(stream) - 1]
    assert to_sorted_tuples(shards.tokens_at([-1, *positions, len(stream)])) == [
        (pos, stream[pos][2]) for pos in positions
    ]
    assert shards.tokens_at([]).count() == shards.tokens_at([len(stream)]).count() == 0
    plan = shards.tokens_at([0])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(part,0), EqualTo(start_in_part,0)" in plan
    assert to_sorted_tuples(shards.counts([1, 40_000])) == [(1, len(rows)), (40_000, 0)]
    token = stream[5][2]
    assert to_sorted_tuples(shards.occurrences(token)) == [
        (pos, *entry[:2]) for pos, entry in enumerate(stream) if entry[2] == token
    ]


def test_empty_input_writes_no_documents_and_existing_output_is_not_overwritten(
    documents, tmp_path
):
    write_args = documents([]), str(tmp_path), tokenizer_file(queries.TOKENIZER), 1
    assert TokenShards.write(*write_args).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        TokenShards.write(*write_args)


def test_query_returns_span_and_checksum_for_each_document(spark, small_dir):
    docs_pdf = load_pandas(small_dir, "documents").sort_values("doc_id")
    stream = reference_token_stream(
        list(zip(docs_pdf.doc_id, docs_pdf.text, strict=True))
    )
    expected = [
        (*doc_span, zlib.crc32(np.array(ids, "<u4"))) for *doc_span, ids in stream
    ]
    assert to_sorted_tuples(queries.token_shards(spark, small_dir)) == expected
