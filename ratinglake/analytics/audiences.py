"""Audience similarity: find businesses that are reviewed by the same users.

Most business pairs with a common reviewer fall below the minimum overlap, so pairs are counted before they are
shuffled: businesses get integer ids, and each business receives, per reviewer, the list of that reviewer's
businesses with larger audiences.

This does not scale to users who review nearly everything. Two exact optimizations avoid generating all pairs for
these *prolific* users, while still counting them in every pair's overlap:

* Businesses are grouped by their set of prolific reviewers (the ``circle`` column). When two businesses share no
  other reviewers, their similarity depends only on their groups and audience sizes. Groups are therefore compared
  instead of businesses, and only the few businesses with the smallest audiences in each can be a top match.
* Once a business has a full list of top matches, a better match requires a minimum overlap. Groups that can't
  reach it are pruned, and the rest are compared using prefix filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from ratinglake.operators.dedup import top_n_per_key
from ratinglake.operators.frames import computed_once, union_all
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import (
    skew_join,
    hot_key_rows,
    get_pairwise_hot_key_threshold,
    repartition_for_fanout,
    repartition_for_rows,
    tiled_join,
)
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

_PAIR_KEYS = ["business_id", "other_business_id"]
_GROUP_PAIR_KEYS = ["circle_id", "other_circle_id"]
_SHARED_REVIEWERS_COL = "shared_reviewers"


def find_similar_audiences(
    reviews: DataFrame, places: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return the top ``places`` matches for each business, ranked by Jaccard similarity of their reviewer sets."""
    interactions = materialize(
        reviews.select("business_id", "user_id").dropna().distinct()
    )
    prolific_users = (
        interactions.groupBy("user_id")
        .count()
        .where(col("count") > get_pairwise_hot_key_threshold(reviews.sparkSession))
    )
    prolific_users = materialize(
        prolific_users.withColumn("number", monotonically_increasing_id())
    )
    profiles = _build_business_profiles(interactions, prolific_users, min_shared)
    pairs = _find_pairs_via_regular_users(
        interactions, prolific_users, profiles, min_shared
    )

    top_matches = result = materialize(
        _top_matches_with_prolific_users(
            pairs, profiles.drop("name"), places, min_shared
        )
    )
    for join_key, other_key in (_PAIR_KEYS, reversed(_PAIR_KEYS)):
        id_lookup = profiles.select("business_id", "name").toDF(join_key, "name")
        result = skew_join(
            result, id_lookup, [join_key], [other_key], "inner", count_in=top_matches
        )
        result = result.withColumn(join_key, col("name")).drop("name")
    return result.select(*top_matches.columns)


def _top_matches_with_prolific_users(
    pairs: DataFrame, profiles: DataFrame, places: int, min_shared: int
) -> DataFrame:
    """Return each business's top matches from ``pairs`` and from pairs that share only prolific users."""

    def rank_candidates(*pair_dfs: DataFrame) -> DataFrame:
        candidates = union_all(
            df.select(*_PAIR_KEYS, _SHARED_REVIEWERS_COL) for df in pair_dfs
        )
        if len(pair_dfs) > 1:
            candidates = candidates.groupBy(*_PAIR_KEYS).agg(
                F.max(_SHARED_REVIEWERS_COL).alias(_SHARED_REVIEWERS_COL)
            )
        return _top_matches(
            materialize(candidates), profiles.select("business_id", "size"), places
        )

    both_directions = stack(lit(2), *_PAIR_KEYS, *reversed(_PAIR_KEYS)).alias(
        *_PAIR_KEYS
    )
    pairs = pairs.select(both_directions, _SHARED_REVIEWERS_COL)
    group_members = profiles.where(size("circle") >= min_shared)
    if group_members.isEmpty():
        return rank_candidates(pairs)

    group_members = materialize(
        group_members.withColumn("circle_id", unhex(md5(to_json("circle"))))
    )
    group_self_pairs = (
        group_members.select("circle_id", "circle_id", size("circle"))
        .toDF(*_GROUP_PAIR_KEYS, _SHARED_REVIEWERS_COL)
        .distinct()
    )
    initial_matches = materialize(
        rank_candidates(
            pairs, _find_pairs_via_groups(group_members, group_self_pairs, places)
        )
    )
    overlapping_groups = _find_overlapping_groups(
        group_members, initial_matches.where(col("place") == places), min_shared
    )
    return rank_candidates(
        initial_matches,
        _find_pairs_via_groups(group_members, overlapping_groups, places),
    )


def _top_matches(pairs: DataFrame, audience_sizes: DataFrame, places: int) -> DataFrame:
    with_sizes = skew_join(
        pairs, audience_sizes, ["business_id"], ["other_business_id"], "inner"
    )
    other_sizes = audience_sizes.toDF("other_business_id", "other_size")
    with_sizes = skew_join(
        with_sizes,
        other_sizes,
        ["other_business_id"],
        ["business_id"],
        "inner",
        count_in=pairs,
    )
    scored = with_sizes.withColumn(
        "similarity",
        col(_SHARED_REVIEWERS_COL)
        / (col("size") + col("other_size") - col(_SHARED_REVIEWERS_COL)),
    )
    top_matches = top_n_per_key(
        scored,
        ["business_id"],
        [desc("similarity"), desc(_SHARED_REVIEWERS_COL), "other_business_id"],
        places,
    )
    return top_matches.select(
        "business_id", "place", "other_business_id", _SHARED_REVIEWERS_COL, "similarity"
    )


def _build_business_profiles(
    interactions: DataFrame, prolific_users: DataFrame, min_shared: int
) -> DataFrame:
    """Return the audience ``size`` and prolific users (``circle``) of businesses with at least ``min_shared`` users.

    The original id moves to ``name``, and ``business_id`` becomes an integer surrogate key with the same sort order.
    """
    audience_sizes = interactions.groupBy(col("business_id").alias("name")).agg(
        count("*").alias("size")
    )
    audience_sizes = materialize(audience_sizes.where(col("size") >= min_shared))
    indexed = (
        OrderedGroups.of(audience_sizes, [], ["name"])
        .with_position("business_id")
        .to_frame()
    )
    business_id = col("business_id").cast(
        "int" if audience_sizes.count() < 2**31 else "bigint"
    )
    # Sort the least active users first. Prolific users are few, as each has reviewed over a thousand businesses.
    prolific_by_business = (
        skew_join(interactions, prolific_users, ["user_id"], ["business_id"], "inner")
        .groupBy(col("business_id").alias("name"))
        .agg(
            sort_array(collect_list(struct("count", "number")))["number"].alias(
                "circle"
            )
        )
    )
    prolific_user_ids = coalesce("circle", array()).alias("circle")
    return materialize(
        indexed.join(prolific_by_business, "name", "left").select(
            business_id, "name", "size", prolific_user_ids
        )
    )


def _find_pairs_via_regular_users(
    interactions: DataFrame,
    prolific_users: DataFrame,
    profiles: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return the unordered pairs that share at least ``min_shared`` users, one or more of them non-prolific."""
    business_struct = struct(
        "size", "business_id", size("circle").alias("prolific")
    ).alias("business")
    businesses = profiles.select(business_struct, col("name").alias("business_id"))
    regular_interactions = skew_join(
        interactions, prolific_users, ["user_id"], ["business_id"], "left_anti"
    )
    business_lists = materialize(
        skew_join(
            regular_interactions,
            businesses,
            ["business_id"],
            ["user_id"],
            "inner",
            count_in=interactions,
        )
        .groupBy("user_id")
        .agg(sort_array(collect_list("business")).alias("businesses"))
        .where(size("businesses") > 1)
        .select("businesses")
    )
    pairs = (
        _count_pairs(business_lists)
        .where(col(_SHARED_REVIEWERS_COL) + col("prolific") >= min_shared)
        .select(*_PAIR_KEYS, _SHARED_REVIEWERS_COL)
    )
    prolific_by_business = profiles.where(size("circle") > 0).select(
        "business_id", "circle"
    )
    if prolific_by_business.isEmpty():
        return pairs

    pairs = materialize(pairs)
    prolific_by_business = materialize(prolific_by_business)
    joined = skew_join(pairs, prolific_by_business, _PAIR_KEYS[:1], _PAIR_KEYS[1:])
    joined = skew_join(
        joined,
        prolific_by_business.toDF(_PAIR_KEYS[1], "other_circle"),
        _PAIR_KEYS[1:],
        _PAIR_KEYS[:1],
        count_in=pairs,
    )
    shared_prolific_count = zeroifnull(
        array_size(array_intersect("circle", "other_circle"))
    )
    return joined.select(
        *_PAIR_KEYS,
        (col(_SHARED_REVIEWERS_COL) + shared_prolific_count).alias(
            _SHARED_REVIEWERS_COL
        ),
    ).where(col(_SHARED_REVIEWERS_COL) >= min_shared)


def _count_pairs(business_lists: DataFrame) -> DataFrame:
    """Count co-occurrences of each business pair in the per-user lists, which are sorted by audience size."""
    length = size("businesses").cast("bigint")
    pair_count = int(
        business_lists.agg(zeroifnull(F.sum(length * (length - 1) / 2))).first()[0]
    )
    larger_business_ids = F.slice("ids", col("index") + 2, size("ids")).alias("larger")
    interactions = (
        business_lists.withColumn("ids", col("businesses.business_id"))
        .select(
            "ids",
            posexplode(F.slice("businesses", 1, size("ids") - 1)).alias(
                "index", "business"
            ),
        )
        .select("business.*", larger_business_ids)
    )

    def count_cooccurrences(df: DataFrame) -> DataFrame:
        pairs = df.select(
            "business_id", "prolific", explode("larger").alias("other_business_id")
        )
        return pairs.groupBy(*_PAIR_KEYS, "prolific").agg(
            count("*").alias(_SHARED_REVIEWERS_COL)
        )

    # Hot businesses have too many users for one task, so they skip the repartition. Few businesses are larger,
    # so map-side aggregation reduces their pairs well.
    is_hot = col("size") > hot_key_rows(business_lists.sparkSession)
    return count_cooccurrences(
        repartition_for_rows(interactions.where(~is_hot), pair_count, "business_id")
    ).unionByName(count_cooccurrences(interactions.where(is_hot)))


def _find_overlapping_groups(
    group_members: DataFrame, cutoff_matches: DataFrame, min_shared: int
) -> DataFrame:
    """Return ordered pairs of distinct groups whose overlap could beat a member's lowest-ranked top match.

    Similarity is bounded by the overlap divided by the business's own audience size. This allows prefix filtering:
    a group that needs an overlap of ``n`` still shares a user with every qualifying group after its ``n - 1`` most
    active users are excluded.
    """
    min_overlap = greatest(
        ceil(col("similarity") * col("size") - 1e-6), lit(min_shared)
    )
    groups = materialize(
        group_members.join(
            cutoff_matches.select("business_id", "similarity"), "business_id", "left"
        )
        .groupBy("circle_id")
        .agg(
            first("circle").alias("circle"),
            F.min(min_overlap).cast("int").alias("needed"),
        )
    )
    prefix = F.slice("circle", 1, greatest(size("circle") - col("needed") + 1, lit(0)))
    prefix_users = groups.withColumn("number", explode(prefix))
    other_group_users = groups.select("circle_id", "circle", explode("circle")).toDF(
        _GROUP_PAIR_KEYS[1], "other_circle", "number"
    )
    return (
        tiled_join(prefix_users, other_group_users, ["number"], *_GROUP_PAIR_KEYS)
        .where(col("circle_id") != col("other_circle_id"))
        .withColumn("common", computed_once(array_intersect("circle", "other_circle")))
        .where((col("common")[0] == col("number")) & (size("common") >= col("needed")))
        .select(*_GROUP_PAIR_KEYS, size("common").alias(_SHARED_REVIEWERS_COL))
    )


def _find_pairs_via_groups(
    group_members: DataFrame, group_pairs: DataFrame, places: int
) -> DataFrame:
    """Expand ``group_pairs`` to business pairs, keeping the smallest-audience candidates per group and overlap."""
    # Keep one extra candidate, since a business may match itself.
    candidate_limit = places + 1
    businesses = group_members.select("business_id", "size", "circle_id")
    smallest_per_group = top_n_per_key(
        businesses, ["circle_id"], ["size", "business_id"], candidate_limit
    ).drop("place")
    smallest_per_group = materialize(
        smallest_per_group.toDF("other_business_id", "other_size", "other_circle_id")
    )
    candidates = skew_join(
        materialize(group_pairs),
        smallest_per_group,
        _GROUP_PAIR_KEYS[1:],
        _GROUP_PAIR_KEYS[:1],
        "inner",
    )
    top_candidates = materialize(
        top_n_per_key(
            candidates,
            ["circle_id", _SHARED_REVIEWERS_COL],
            ["other_size", "other_business_id"],
            candidate_limit,
        )
    )
    pairs = skew_join(
        repartition_for_fanout(businesses),
        top_candidates,
        ["circle_id"],
        ["business_id"],
        "inner",
    )
    return pairs.where(col("business_id") != col("other_business_id"))


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten businesses with the most similar audiences for each business."""
    return find_similar_audiences(Dataset(spark, data_dir).reviews())
