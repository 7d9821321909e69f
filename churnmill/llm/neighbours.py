"""Approximate nearest neighbour search in Euclidean distance using multi-index hashing.

Each vector is encoded as a binary code and sharded by a hash of its id, so duplicate vectors are spread evenly.
Each task processes one shard and one block of queries: it retrieves all codes within a Hamming radius of each query
and reranks those candidates by exact distance. Only the top k per query and shard are shuffled for the final merge.

Query blocks are searched sequentially and each block's results are persisted. Shuffle files therefore hold one copy
of the index regardless of the number of queries, and completed blocks survive executor loss.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmill.llm.batches import make_batch_builder
from churnmill.llm.fitting import sample_by_hash
from churnmill.llm.multi_index import Quantizer, SubstringTables, hamming
from churnmill.llm.ragged import to_lists
from churnmill.llm.workspace import Workspace
from churnmill.operators.matrices import to_matrix

CODE_BITS = 256
SAMPLE_ROWS = 8192
CALIBRATION_QUERIES = 200
SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of persisted ``rows`` (id, vector and binary code), with the quantizer and its training sample."""

    rows: DataFrame
    n_rows: int
    sample: np.ndarray
    quantizer: Quantizer

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = CODE_BITS, sample_rows: int = SAMPLE_ROWS
    ) -> "NeighbourIndex":
        """Index each valid ``embedding`` by ``vec_id``, training the quantizer on at most ``sample_rows`` rows.

        A row is dropped if its id is null, or if its vector is null, empty, all zeros, contains a null or non-finite
        value, or does not have the most common dimension. Duplicate ids are resolved by keeping the vector that
        sorts first. Other columns are ignored, and empty input produces an empty index.
        """
        if bits < 64 or bits % 64:
            raise ValueError("the number of bits must be a multiple of 64")
        with Workspace(vectors.sparkSession) as workspace:
            valid_vectors = workspace.store("usable", _clean_vectors(vectors))
            dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
            dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (
                1,
                0,
            )
            valid_vectors = valid_vectors.filter(F.size("vector") == dim)
            sample = (
                _to_float_matrix(
                    sample_by_hash(valid_vectors, sample_rows, "vec_id").toArrow()[
                        "vector"
                    ]
                )
                if n_rows
                else np.ones((1, 1))
            )
            quantizer = Quantizer.fit(sample, bits)

            @F.arrow_udf("array<long>")
            def encode(batch: pa.Array) -> pa.Array:
                return to_lists(
                    quantizer.encode(to_matrix(batch)).ravel(),
                    np.full(len(batch), bits // 64),
                )

            rows = Workspace(vectors.sparkSession).store(
                "index", valid_vectors.withColumn("code", encode("vector"))
            )
        return cls(rows, n_rows, sample, quantizer)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.98,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding the query's own ``vec_id``.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance), with ties broken by
        ascending id. Queries are validated and deduplicated like indexed rows. The search radius is calibrated to
        reach ``recall`` against brute-force search on the sample.
        """
        if k < 1 or shard_rows < 1 or not 0 < recall <= 1:
            raise ValueError(
                "k and the shard size must be positive, and the recall above 0 and at most 1"
            )
        share = self.shortlist_share(k, recall)
        result_workspace = Workspace(queries.sparkSession)
        with Workspace(queries.sparkSession) as workspace:
            valid_queries = workspace.store(
                "queries",
                _clean_vectors(queries).filter(
                    F.size("vector") == self.sample.shape[1]
                ),
            )
            n_blocks = valid_queries.count() // BLOCK_QUERIES + 1
            for block_index in range(n_blocks):
                block = valid_queries.filter(
                    f"pmod(xxhash64('block', vec_id), {n_blocks}) = {block_index}"
                )
                neighbours = result_workspace.store(
                    "neighbours",
                    self._search_block(block, k, share, shard_rows),
                    append=True,
                )
        return neighbours

    def shortlist_share(self, k: int, recall: float) -> float:
        """Estimate the fraction of the sample, ranked by Hamming distance, needed to reach ``recall`` at ``k``."""
        codes = self.quantizer.encode(self.sample)
        hamming_ranks = []
        for query, code in zip(self.sample[:CALIBRATION_QUERIES], codes):
            hamming_distances = hamming(codes, code)
            true_neighbours = np.argsort(_euclidean_distances(self.sample, query))[
                1 : k + 1
            ]
            hamming_ranks.extend(
                np.searchsorted(
                    np.sort(hamming_distances), hamming_distances[true_neighbours]
                )
                + 1
            )
        return float(np.quantile(hamming_ranks or [1], recall)) / len(self.sample)

    def _search_block(
        self, queries: DataFrame, k: int, share: float, shard_rows: int
    ) -> DataFrame:
        """Replicate a query block to every shard, rerank a ``share`` of each shard per query, and merge the top k."""
        quantizer = self.quantizer
        n_shards = self.n_rows // shard_rows + 1
        make_batch = make_batch_builder(_NEIGHBOURS_SCHEMA)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(block) and len(shard):
                ids = shard["vec_id"].to_numpy()
                vectors = _to_float_matrix(shard["vector"])
                query_vectors = _to_float_matrix(block["vector"])
                tables = SubstringTables(to_matrix(shard["code"].combine_chunks()))
                min_candidates = max(4 * k, math.ceil(share * len(ids)))
                for query_id, query, code in zip(
                    block["vec_id"].to_pylist(),
                    query_vectors,
                    quantizer.encode(query_vectors),
                ):
                    candidate_rows = tables.nearest(code, min_candidates)
                    candidate_rows = candidate_rows[ids[candidate_rows] != query_id]
                    distances = _euclidean_distances(vectors[candidate_rows], query)
                    top_k = np.lexsort((ids[candidate_rows], distances))[:k]
                    results.append(
                        (
                            np.full(len(top_k), query_id),
                            ids[candidate_rows[top_k]],
                            distances[top_k],
                        )
                    )
            return pa.Table.from_batches(
                [make_batch(map(np.concatenate, zip(*results)))]
            )

        queries_by_shard = queries.withColumn(
            "shard", F.expr(f"explode(sequence(0, {n_shards - 1}))")
        ).groupBy("shard")
        shards = self.rows.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64('shard', vec_id), {n_shards}))")
        )
        candidates = queries_by_shard.cogroup(shards.groupBy("shard")).applyInArrow(
            search_shard, _NEIGHBOURS_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.groupBy(F.expr("bigint(vec_id) AS vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _to_float_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors.combine_chunks()).astype(np.float64)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))
