"""End-to-end pipeline tests on a synthetic corpus with injected toxic terms, duplicates and repeated passages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnmill.llm.pretokenizer import tokenizer_file
from churnmill.llm.queries import TOKENIZER
from churnmill.llm.workspace import Workspace
from tests.llm.texts import random_text

PASSAGE = random_text(9999, 60)


@pytest.fixture
def folder(documents, frame, tmp_path):
    def write_dataset(rows, labels):
        columns = {
            "source": F.expr("nullif(string(doc_id % 3), '2')"),
            "n_chars": F.expr("bigint(length(text))"),
        }
        documents(rows).withColumns(columns).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        frame("doc_id long, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_dataset


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {
        doc_id: random_text(doc_id, 80) + " grobnik zarfle" * (doc_id % 10 == 0)
        for doc_id in range(600)
    }
    texts |= {701: texts[1], 702: texts[2] + " more"}
    texts |= {
        703: f"{random_text(703, 80)} {PASSAGE}",
        704: f"{PASSAGE}\n{random_text(704, 80)}",
    }
    texts |= {705: None, 706: "", 707: random_text(707, 50_000), None: "no id"}
    data_dir = folder(
        [*texts.items(), (3, texts[3])],
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)],
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            Workspace(spark).store(name, stage(spark, stage_dfs[-1], data_dir))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, deduped, span_deduped, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in non_toxic} == set(texts) - set(range(0, 600, 10))
    assert Counter(deduped) == Counter(
        row for row in non_toxic if row.doc_id not in (701, 702)
    )
    assert {row.doc_id: row.text for row in span_deduped} == {
        row.doc_id: row.text for row in deduped
    } | {704: random_text(704, 80)}
    assert all(row.n_chars == len(row.text) for row in span_deduped if row.text)
    assert set(mixed) < set(span_deduped) and max(Counter(mixed).values()) > 1
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in tokenized) == expected


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
