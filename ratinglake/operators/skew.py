"""Hot key detection and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ratinglake.scratch import materialize
from ratinglake.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.ratinglake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Maximum number of hot keys inlined in the query plan, largest first. The rest are materialized and joined.
MAX_COLLECTED_HOT_KEYS = 1_000

# Number of rows a task can aggregate in memory, even if every key is distinct.
MAX_ROWS_PER_TASK = 1_000_000

NUM_SPLITS = "_pieces"
_SALT = "_salt"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_pairwise_hot_key_threshold(spark: SparkSession) -> int:
    """Return the hot key threshold for pairwise operations, whose cost is quadratic in the rows per key."""
    return 4 * isqrt(hot_key_rows(spark))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys that have too many rows for one task.

    Keys are identified by hash. A collision only causes a small group to be treated as hot, which doesn't
    change the result.
    """

    keys: Sequence[str]
    listed: list[int]
    further: DataFrame | None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        threshold: int | None = None,
        count: Column | None = None,
    ) -> HotKeys | None:
        """Return the keys whose row count (or ``count`` aggregate) exceeds ``threshold``, or None if none do."""
        threshold = threshold or hot_key_rows(df.sparkSession)
        size = F.count("*") if count is None else count
        sizes = (
            df.groupBy(xxhash64(*keys).alias("_hash"))
            .agg(size.alias("size"))
            .where(col("size") > threshold)
        )
        top_hashes = [
            row["_hash"]
            for row in sizes.orderBy(desc("size")).take(MAX_COLLECTED_HOT_KEYS)
        ]
        if len(top_hashes) < MAX_COLLECTED_HOT_KEYS:
            return cls(keys, top_hashes, None) if top_hashes else None
        num_splits = least(ceil(col("size") / threshold), lit(_max_splits(df))).cast(
            "int"
        )
        return cls(
            keys,
            top_hashes,
            materialize(sizes.select("_hash", num_splits.alias(NUM_SPLITS))),
        )

    def mark(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add ``NUM_SPLITS``, the number of tasks for each row's key. ``salt_cols`` should vary within a key."""
        key_hash = xxhash64(*self.keys)
        max_splits = _max_splits(df)
        top_key_splits = when(key_hash.isin(self.listed), max_splits)
        if self.further is None:
            return df.withColumn(NUM_SPLITS, top_key_splits.otherwise(1))
        # Salt this lookup join too. Keys not in ``listed`` are no larger than any in it, so they need fewer salts.
        num_salts = max_splits // MAX_COLLECTED_HOT_KEYS + 1
        lookup = self.further.withColumn(
            "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        salt = pmod(F.hash(*salt_cols), top_key_splits.otherwise(num_salts))
        joined = df.join(
            lookup, [key_hash == col("_hash"), salt == col("_lane")], "left"
        )
        return joined.withColumn(
            NUM_SPLITS, coalesce(top_key_splits, NUM_SPLITS, lit(1))
        ).drop("_hash", "_lane")


def _max_splits(df: DataFrame) -> int:
    return 4 * shuffle_partitions(df.sparkSession)


@dataclass(frozen=True)
class JoinSalter:
    """Prepares both sides of a join on ``keys``, which include a salt column if any key is hot."""

    keys: list[str]
    hot: HotKeys | None

    @classmethod
    def of(
        cls, skewed_df: DataFrame, keys: Sequence[str], count: Column | None = None
    ) -> JoinSalter:
        hot_keys = HotKeys.find(skewed_df, keys, count=count)
        return cls([*keys, _SALT] if hot_keys else list(keys), hot_keys)

    def scatter(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Assign a salt to each row of the skewed side by hashing ``salt_cols``."""
        if self.hot is None:
            return df
        return (
            self.hot.mark(df, salt_cols)
            .withColumn(_SALT, pmod(F.hash(*salt_cols), NUM_SPLITS))
            .drop(NUM_SPLITS)
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the lookup side once per salt value of its key."""
        if self.hot is None:
            return df
        salts = explode(sequence(lit(0), col(NUM_SPLITS) - 1))
        return (
            self.hot.mark(df, self.hot.keys).withColumn(_SALT, salts).drop(NUM_SPLITS)
        )


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    count_in: DataFrame | None = None,
    count: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` when a single key may account for a large share of ``skewed_df``.

    If ``lookup_df`` is within the broadcast threshold it is broadcast, so skew has no effect. Otherwise each
    hot key is salted across tasks by the hash of ``salt_cols`` (columns that vary within a key), and the
    matching rows of ``lookup_df`` are replicated for every salt value.

    Hot key detection evaluates ``skewed_df``. If that is expensive, pass a cheaper DataFrame with roughly the
    same keys as ``count_in``, such as the source table of ``skewed_df``. Pass ``count`` if a key's size there
    is an aggregate other than its row count. Neither option changes the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join can't repeat rows of its right side.")
    if fits_broadcast(lookup_df):
        return skewed_df.join(broadcast(lookup_df), list(keys), how)
    salter = JoinSalter.of(skewed_df if count_in is None else count_in, keys, count)
    return (
        salter.scatter(skewed_df, salt_cols)
        .join(salter.repeat(lookup_df), salter.keys, how)
        .drop(_SALT)
    )


def shuffle_skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    count_in: DataFrame,
    count: Column | None = None,
) -> DataFrame:
    """Run a left ``skew_join`` without broadcasting, for a ``lookup_df`` that grows with ``skewed_df``."""
    salter = JoinSalter.of(count_in, keys, count)
    return (
        salter.scatter(skewed_df, salt_cols)
        .join(salter.repeat(lookup_df).hint("merge"), salter.keys, "left")
        .drop(_SALT)
    )


def repartition_for_fanout(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition to full parallelism before a fan-out, whose small input would otherwise get too few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *cols)


def repartition_for_rows(
    df: DataFrame, expected_rows: int, *cols: Column | str
) -> DataFrame:
    """Repartition for a fan-out to ``expected_rows``, adding partitions if tasks would exceed ``MAX_ROWS_PER_TASK``."""
    return df.repartition(
        max(
            shuffle_partitions(df.sparkSession), expected_rows // MAX_ROWS_PER_TASK + 1
        ),
        *cols,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join on keys that may be hot on both sides, producing a quadratic number of matches.

    A hot key's matches are split into a grid of tiles, each with its own join key. Each record is assigned
    to a grid row (left) or column (right) by the hash of its id, and replicated to every tile along it.
    """
    spark = left.sparkSession
    hot_keys = HotKeys.find(
        left.select(*keys).union(right.select(*keys)),
        keys,
        get_pairwise_hot_key_threshold(spark),
    )
    if hot_keys is not None:
        grid_size = least(NUM_SPLITS, lit(2 * isqrt(_max_splits(left))))

        def assign_tiles(
            df: DataFrame, id_col: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = hot_keys.mark(df, [id_col]).withColumn(
                salt_col, pmod(F.hash(id_col), grid_size)
            )
            return salted.withColumn(
                replica_col, explode(sequence(lit(0), grid_size - 1))
            ).drop(NUM_SPLITS)

        left = assign_tiles(left, left_id, "_row", "_column")
        right = assign_tiles(right, right_id, "_column", "_row")
        keys = [*keys, "_row", "_column"]
    # Force a sort-merge join: Spark's size estimates ignore row replication, so it could wrongly broadcast.
    return (
        repartition_for_fanout(left, *keys)
        .join(repartition_for_fanout(right, *keys).hint("merge"), list(keys))
        .drop("_row", "_column")
    )
