"""Skew-resistant ordered window functions.

A standard window sorts each group in one task, and a single model or reseller account can make up a third of a log.
This module range-partitions rows by group and sort key into ranges of roughly equal size. Only groups that contain
a range boundary are split into chunks. The window runs within each chunk, and state from preceding chunks is carried
over through a summary with at most two rows per boundary. Boundaries only affect work distribution; results are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from churnmill.functions.sql_text import array, quote, quote_all
from churnmill.operators.frames import parallelism

RANGES_PER_PARTITION = 8
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 8

PIECE = "_piece"
WHOLE_GROUP = -1

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``keys`` and sorted by ``order``, with large groups split at the boundaries in ``cuts``.

    The ``order`` columns must uniquely identify each row within its group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Row]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Choose range boundaries from a bounded sample containing the row with the smallest hash in each bucket.

        Rows with equal ``keys`` and ``order`` values count once, so ``rows`` can be the raw scan even if the window
        later runs on a deduplicated or aggregated version of it.
        """
        n_buckets = SAMPLES_PER_RANGE * min(
            RANGES_PER_PARTITION * parallelism(rows.sparkSession), MAX_RANGES
        )
        sort_cols = ["_group", *map(quote, order)]
        sample = (
            rows.selectExpr(f"{_group_hash(keys)} AS _group", *map(quote, order))
            .withColumn("_draw", F.expr(f"xxhash64({', '.join(sort_cols)})"))
            .groupBy(F.expr(f"pmod(_draw, {n_buckets})"))
            .agg(
                F.struct(
                    *(
                        F.expr(f"min_by({column}, _draw) AS {column}")
                        for column in sort_cols
                    )
                ).alias("place")
            )
            .orderBy("place")
            .limit(n_buckets)
            .select(
                F.to_json("place", _MICROSECOND_TIMESTAMP_OPTIONS).alias("json"),
                F.col("place._group").alias("group"),
            )
            .collect()
        )
        return cls(keys, order, sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])

    def running_totals(
        self, rows: DataFrame, values: Sequence[str], descending: bool = False
    ) -> DataFrame:
        """Add ``<value>_running``, the group's cumulative sum including the current row, and ``<value>_total``."""
        across_chunks, within_chunk = self._windows(descending)
        carry_cols, output_cols = {}, {}
        for value_col in values:
            sum_expr = F.sum(value_col)
            carry_cols[f"_{value_col}_before"] = sum_expr.over(_before(across_chunks))
            carry_cols[f"_{value_col}_group"] = sum_expr.over(_all(across_chunks))
            running_sum = sum_expr.over(
                within_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            output_cols[f"{value_col}_running"] = running_sum + F.coalesce(
                f"_{value_col}_before", F.lit(0)
            )
            output_cols[f"{value_col}_total"] = F.coalesce(
                f"_{value_col}_group", sum_expr.over(_all(within_chunk))
            )
        return self._compute(
            rows,
            [F.sum(_null_unless_split(name)).alias(name) for name in values],
            carry_cols,
            output_cols,
        )

    def nearest_value(
        self, rows: DataFrame, value_col: str, name: str, following: bool = False
    ) -> DataFrame:
        """Add column ``name`` with the group's previous non-null ``value_col``, or the next one if ``following``.

        This acts as ``lag`` if the column is never null, and as an as-of join if only one side of a union populates it.
        """
        across_chunks, within_chunk = self._windows(descending=following)
        agg_func = F.min_by if following else F.max_by
        edge_value = agg_func(
            value_col,
            F.when(_null_unless_split(value_col).isNotNull(), F.struct(*self.order)),
        )
        last_value = F.last(value_col, ignorenulls=True)
        result = F.coalesce(last_value.over(_before(within_chunk)), "_inherited")
        return self._compute(
            rows,
            [edge_value.alias(value_col)],
            {"_inherited": last_value.over(_before(across_chunks))},
            {name: result},
        )

    def least_after(self, rows: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add column ``name`` with the minimum ``value_col`` over the group's following rows; null for the last row."""
        across_chunks, within_chunk = self._windows(descending=True)
        carry_cols = {"_inherited": F.min(value_col).over(_before(across_chunks))}
        result = F.least(F.min(value_col).over(_before(within_chunk)), "_inherited")
        return self._compute(
            rows,
            [F.min(_null_unless_split(value_col)).alias(value_col)],
            carry_cols,
            {name: result},
        )

    def with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add the chunk ID column ``PIECE``: the row's range index if its group is split, otherwise ``WHOLE_GROUP``.

        The boundaries are literals in the query plan, so chunk assignment is deterministic across task retries.
        """
        if not self.cuts:
            return rows.withColumn(PIECE, F.lit(WHOLE_GROUP))
        keyed_df = rows.selectExpr(
            "*",
            f"struct({_group_hash(self.keys)} AS _group, {quote_all(self.order)}) AS _place",
        )
        sort_key_type = keyed_df.schema["_place"].dataType.toNullable()
        bounds = F.from_json(
            F.lit(f"[{','.join(bound.json for bound in self.cuts)}]"),
            ArrayType(sort_key_type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        is_split = F.expr(
            f"_place._group IN ({', '.join(sorted({f'{bound.group}L' for bound in self.cuts}))})"
        )
        chunk_id = F.when(is_split, _bisect(bounds, len(self.cuts), F.col("_place")))
        return (
            keyed_df.withColumn("_place", F.col("_place").cast(sort_key_type))
            .withColumn(PIECE, F.coalesce(chunk_id, F.lit(WHOLE_GROUP)))
            .drop("_place")
        )

    def _compute(
        self,
        rows: DataFrame,
        chunk_aggs: list[Column],
        carry_cols: dict[str, Column],
        output_cols: dict[str, Column],
    ) -> DataFrame:
        """Aggregate each chunk with ``chunk_aggs``, compute ``carry_cols`` across chunks, and add ``output_cols``."""
        chunked_df = self.with_pieces(rows)
        join_key = F.struct(*self.keys, PIECE).alias("_identity")
        # Unsplit groups collapse into one row of nulls. A filter on them would be pushed down to the scan,
        # preventing this branch from reusing the shuffles upstream of the window.
        summary_df = chunked_df.groupBy(
            *(_null_unless_split(key).alias(key) for key in self.keys), PIECE
        ).agg(*chunk_aggs)
        carry_df = summary_df.select(
            join_key, *(column.alias(name) for name, column in carry_cols.items())
        )
        # Safe to broadcast: there are at most 2 * MAX_RANGES chunks.
        joined_df = chunked_df.select("*", join_key).join(
            F.broadcast(carry_df), "_identity", "left"
        )
        return joined_df.withColumns(output_cols).drop("_identity", PIECE, *carry_cols)

    def _windows(self, descending: bool) -> tuple[WindowSpec, WindowSpec]:
        """Return the window across a group's chunks and the window within a chunk."""
        direction = F.desc if descending else F.asc
        across_chunks = Window.partitionBy(*self.keys).orderBy(direction(PIECE))
        return across_chunks, Window.partitionBy(*self.keys, PIECE).orderBy(
            *map(direction, self.order)
        )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({quote_all(keys) or 0})"


def _bisect(bounds: Column, count: int, sort_key: Column) -> Column:
    """Return how many of the ``count`` ascending boundaries are at or below ``sort_key``, using binary search.

    The search runs as a loop because unrolling it into one column per step would make the expression grow
    exponentially in Spark's optimizer.
    """
    steps = F.expr(array(str(1 << bit) for bit in reversed(range(count.bit_length()))))

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(F.get(bounds, next_index - 1) <= sort_key, next_index).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def _null_unless_split(name: str) -> Column:
    return F.expr(f"IF({PIECE} = {WHOLE_GROUP}, NULL, {quote(name)})")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _all(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
