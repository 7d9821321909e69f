"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, so they can be skipped or run independently. See each operator for how it handles
null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.llm.bpe import encode_texts
from churnmill.llm.jaccard_join import drop_near_duplicates
from churnmill.llm.mixing import mix_sources
from churnmill.llm.pretokenizer import tokenizer_file
from churnmill.llm.queries import SOURCE_WEIGHTS, TOKENIZER, toxicity_model
from churnmill.llm.substrings import deduplicate_substrings
from churnmill.llm.toxicity import drop_toxic
from churnmill.llm.workspace import Workspace
from churnmill.operators.frames import repartition_by_size
from churnmill.sources.dataset import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.8."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, drop documents left empty and recompute ``n_chars``."""
    deduped = deduplicate_substrings(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document IDs."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_tokens``, token ``ids`` and the decoded text's SHA-256."""
    encoded = encode_texts(docs, tokenizer_file(TOKENIZER), with_decoded=True)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = repartition_by_size(read_table(spark, sf_dir, "documents"))
    workspace = Workspace(spark)
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs
