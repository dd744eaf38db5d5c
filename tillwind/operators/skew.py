"""Hot key detection and salted joins for skewed data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillwind.operators.sizing import fits_broadcast, get_shuffle_partitions
from tillwind.sources.workspace import create_small_dataframe

SALT_COLUMN = "_salt"

# Salt buckets are sized to at most an average shuffle partition divided by this value.
_SPLITS_PER_PARTITION = 4


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets.

    Only keys that need multiple buckets are returned, so the result has fewer entries than four
    times the number of shuffle partitions, regardless of input size.
    """
    return hot_keys_of_each(rows, [keys])[0]


def hot_keys_of_each(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Return the ``find_hot_keys`` result for each key set, in a single pass over the rows."""
    hot_key_maps = [{} for _ in key_sets]
    if key_sets:
        hashes = array(*(xxhash64(*keys) for keys in key_sets))
        key_counts = rows.select(posexplode(hashes)).groupBy("pos", "col").count()
        total_rows = key_counts.agg(F.sum("count") / len(key_sets)).scalar()
        num_buckets = ceil(
            col("count")
            / total_rows
            * (_SPLITS_PER_PARTITION * get_shuffle_partitions(rows))
        )
        hot_keys_df = key_counts.select(
            "pos", "col", num_buckets.alias("pieces")
        ).where("pieces > 1")
        for key_set_index, key_hash, bucket_count in hot_keys_df.collect():
            hot_key_maps[key_set_index][key_hash] = bucket_count
    return hot_key_maps


def salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, replicating hot key lookup rows for every salt value.

    The salt depends on a row's content and input partition but not on row order, so it is
    deterministic across task retries, and exact duplicates can still land in different buckets.
    """
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"keys are matched by hash, so {keys} need the same types on both sides"
        )
    if not hot:
        return rows.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    bucket_counts = create_small_dataframe(
        rows.sparkSession, list(hot.items()), "_key_hash bigint, _pieces bigint"
    )
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(bucket_counts), xxhash64(*keys) == col("_key_hash"), "left"
        )
        return joined.select(*df.columns, salt.alias(SALT_COLUMN))

    return (
        add_salt(
            rows, pmod(xxhash64(*rows.columns, spark_partition_id()), num_buckets)
        ),
        add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1))),
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key (left, inner, semi or anti).

    Spark broadcasts ``lookup_df`` if it is within the session's threshold. Otherwise, the hot keys
    of ``rows`` are detected and salted. Pass ``skewed_like`` to detect them in a cheaper DataFrame
    with the same key distribution, such as the fact table before any other join.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    return _salted_join(rows, lookup_df, keys, how, hot_keys)


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: Mapping[int, int],
    tasks: int = 0,
) -> DataFrame:
    rows, lookup_df = salt_hot_keys(rows, lookup_df, keys, hot)
    if tasks:
        # Spark drops a constant salt from the join keys, so partitioning by it would add a shuffle.
        partition_cols = [*keys, SALT_COLUMN] if hot else keys
        tasks = max(tasks, get_shuffle_partitions(rows))
        rows = rows.repartition(tasks, *partition_cols)
        lookup_df = lookup_df.repartition(tasks, *partition_cols)
    return rows.join(lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_lookups(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    skewed_like: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Left-join ``rows`` to each of ``tables``, a mapping from join key to lookup table.

    Shuffle joins run first, while the rows are still narrow, and their hot keys are detected in a
    single pass. Each shuffle join runs in at least ``tasks`` tasks.
    """
    shuffle_keys = [
        key for key, lookup_df in tables.items() if not fits_broadcast(lookup_df)
    ]
    hot_key_maps = hot_keys_of_each(
        rows if skewed_like is None else skewed_like, [[key] for key in shuffle_keys]
    )
    for key, hot_keys in zip(shuffle_keys, hot_key_maps, strict=True):
        rows = _salted_join(rows, tables[key], [key], "left", hot_keys, tasks)
    for key, lookup_df in tables.items():
        if key not in shuffle_keys:
            rows = rows.join(lookup_df, key, "left")
    return rows
