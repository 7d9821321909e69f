"""Key validation, deduplication, upserts and lookup joins.

Rows are reduced map-side before shuffling, so a skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnmill.functions.sql_text import column_name, quote, quote_all, struct_of
from churnmill.operators.frames import default_settings, columns_except, parallelism
from churnmill.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024**2
# Maximum number of 64-bit words in a bitmap of changed or duplicate keys, regardless of key count.
BITMAP_WORDS = 2**18


def deduplicate_by_id(
    rows: DataFrame, id_col: str, *columns: str | Column
) -> DataFrame:
    """Select the ID and given columns, with one row per ID. Rows sharing an ID must be exact duplicates."""
    return rows.select(id_col, *columns).distinct()


def deduplicate_wide_rows(
    rows: DataFrame, *id_cols: str, read_once: bool = False
) -> DataFrame:
    """Deduplicate wide rows like ``deduplicate_by_id``, shuffling only those that match a bitmap of duplicate IDs.

    The IDs are scanned eagerly, and the full rows twice more. For small or expensive inputs, set ``read_once`` to
    shuffle all rows in a single scan instead. A full shuffle is also used if duplicate IDs outnumber the bitmap's bits.
    """
    if read_once:
        return _select_nth_occurrence(rows, id_cols, 1)
    # ID-only rows are so small that AQE would coalesce partitions until one task sorts millions of them.
    with default_settings(
        rows.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicate_ids_df = checkpoint(
            _select_nth_occurrence(rows.select(*id_cols), id_cols, 2)
        )
    if duplicate_ids_df.count() > 64 * BITMAP_WORDS:
        return _select_nth_occurrence(rows, id_cols, 1)
    candidates_df, unique_df = _split_by_bitmap(rows, duplicate_ids_df, id_cols)
    return _select_nth_occurrence(candidates_df, id_cols, 1).unionByName(unique_df)


def _select_nth_occurrence(
    rows: DataFrame, id_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n``-th row per ID, if any. Spark drops rows beyond the ``n``-th in each task before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy(*id_cols).orderBy(*id_cols))
    return rows.withColumn("_copy", row_num).filter(F.col("_copy") == n).drop("_copy")


def _any_null(keys: Sequence[str]) -> str:
    return "(" + " OR ".join(f"{quote(key)} IS NULL" for key in keys) + ")"


def count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Return distinct rows with their occurrence count in column ``name``."""
    return rows.groupBy(*map(column_name, rows.columns)).agg(F.count("*").alias(name))


def find_conflicting_keys(distinct_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that appear in more than one row of a deduplicated DataFrame."""
    return (
        distinct_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def audit_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with ``n_rows``, ``n_variants`` and ``problem``."""
    problem = f"CASE WHEN {_any_null(keys)} THEN 'null_key' WHEN n_variants = 1 THEN 'repeated' ELSE 'conflicting' END"
    return (
        count_duplicates(rows, "_copies")
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(f"n_rows > 1 OR {_any_null(keys)}")
        .withColumn("problem", F.expr(problem))
    )


def require_unique_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example key if any key is null or duplicated."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    n_invalid, example = (
        counts_df.filter(f"_rows > 1 OR {_any_null(keys)}")
        .agg(F.count("*"), F.max(F.struct(*keys)))
        .first()
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} null or repeated keys, such as {example.asDict()}"
        )


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``."""
    value_struct = struct_of(columns_except(rows, *keys))
    latest_df = rows.groupBy(*keys).agg(
        F.expr(f"max_by({value_struct}, {struct_of(order)})").alias("_row")
    )
    return latest_df.select(*keys, "_row.*")


def upsert_latest(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing a row only if its update is newer by ``order``.

    Both inputs must have the same columns and one row per key. Nulls in ``order`` sort as oldest. Only target rows
    that match a bitmap of the updated keys are shuffled.
    """
    value_struct = struct_of(columns_except(target_df, *keys))

    def pack_columns(rows: DataFrame, alias: str) -> DataFrame:
        return rows.selectExpr(
            *map(quote, keys),
            f"{value_struct} AS {alias}",
            f"{struct_of(order)} AS {alias}_age",
        )

    candidates_df, unchanged_df = _split_by_bitmap(target_df, updates_df, keys)
    joined_df = pack_columns(candidates_df, "_old").join(
        pack_columns(updates_df, "_new"), list(keys), "full"
    )
    latest_expr = "IF(_old IS NULL OR _new_age > _old_age, _new, _old) AS _row"
    return (
        joined_df.selectExpr(*map(quote, keys), latest_expr)
        .select(*keys, "_row.*")
        .unionByName(unchanged_df)
    )


def _split_by_bitmap(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split rows into possible key matches with ``other_df`` (including false positives) and definite non-matches."""
    # Cast to a common schema, since equal keys only hash equally when their types match.
    key_schema = rows.select(*keys).union(other_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(column_name(field.name)).cast(field.dataType) for field in key_schema)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS)
    bit_index = F.pmod(key_hash, 64).cast("int")
    positions_df = other_df.select(word_index.alias("_word"), bit_index.alias("_bit"))
    bitmap_df = F.broadcast(
        positions_df.groupBy("_word").agg(
            F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return [rows.join(bitmap_df, is_set, how) for how in ("left_semi", "left_anti")]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows with potentially skewed join keys to a stored or cached lookup table with one row per key.

    The lookup table is broadcast if its estimated size is small enough. Otherwise the join is salted with a hash of
    the whole row (so deduplicate the input first), and each lookup row is replicated only for the salts that occur
    with its key. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    lookup_bytes = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    if (lookup_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    salt = F.expr(
        f"pmod(xxhash64({quote_all(rows.columns)}), {parallelism(rows.sparkSession)})"
    )
    salted_df = rows.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
