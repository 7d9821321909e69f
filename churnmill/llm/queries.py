"""Queries that run the text operators with production settings on the full tables in a data directory.

When an operator's output is as large as its input, the query returns digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmill.llm.bpe import encode_texts
from churnmill.llm.html_extraction import extract_main_text
from churnmill.llm.jaccard_join import jaccard_join
from churnmill.llm.mixing import plan_mix
from churnmill.llm.neighbours import NeighbourIndex
from churnmill.llm.pretokenizer import tokenizer_file
from churnmill.llm.quality import assess_quality, fit_line_model
from churnmill.llm.substrings import remove_duplicate_spans
from churnmill.llm.token_shards import TokenShards
from churnmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from churnmill.operators.frames import repartition_by_size
from churnmill.sources.dataset import read_table
from churnmill.sources.scratch import ScratchSpace

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_by_size(read_table(spark, data_dir, "documents"))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` with the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.9."""
    return jaccard_join(
        _read_documents(spark, data_dir), shingle_words=3, similarity=0.9
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document; return word counts and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.expr("nvl(text, '')"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduped = remove_duplicate_spans(_read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    mix_plan = plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded = encode_texts(
        _read_documents(spark, data_dir), tokenizer_file(TOKENIZER), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's stream offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shards = TokenShards.write(
        docs, ScratchSpace(spark).path("tokens"), tokenizer_file(TOKENIZER), END_ID
    )
    return shards.documents(as_bytes=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    model = fit_line_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    )
    return assess_quality(docs, model).drop("boilerplate_lines")
