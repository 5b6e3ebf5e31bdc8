"""Convert chat logs to training text using only DataFrame functions.

A service that logs the full history with every request stores a conversation once per turn, each time under
a new id. Rolling hashes over the turns identify snapshots that are prefixes of a longer conversation, and only
the maximal ones are rendered. Deduplication runs on hashes alone, so text is shuffled only for rendering.

Input rows are ``(conv_id, turn, role, text)``; other columns are ignored. Null text is treated as empty and
a null role as ``unknown``. Duplicate rows count once. Null turn numbers sort last, and ties on the turn
number are broken by role (system, user, assistant, others) and then by content digest. Rows with a null
conversation id are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    nullif,
    replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ratinglake.llm.documents import text_or_empty
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.scratch import Scratch, materialize

_ROLE_ORDER = ("system", "user", "assistant")
_TURN_ORDER = ("unnumbered", "turn", "role_rank", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape the turn markers in ``text`` by inserting a space into each, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the maximal conversations as ``(conv_id, part, n_turns, n_copies, text, trained_spans)``.

    Conversations are compared by their ordered roles and texts, not by turn number. Among ``n_copies``
    duplicates, the one with the smallest id is kept. Each conversation produces one row, unless it exceeds
    ``turns_per_part`` turns and is split into parts 0, 1, ... that concatenate to the full text.
    ``trained_spans`` holds the ``start`` and ``end`` code point offsets, within the part, of each trained
    role's text including its end marker.
    """
    scratch = Scratch()
    turns = _normalize_turns(turns)
    prefixes = scratch.save(_with_prefix_hashes(turns))
    parts = explode(
        sequence(lit(0), _part_index(col("n_turns"), turns_per_part))
    ).alias("part")
    maximal = materialize(
        _find_maximal_conversations(prefixes).select("conv_id", parts, "n_copies")
    )
    # Few conversations have a second part, so Spark can usually broadcast these turns.
    overflow = prefixes.where(col("position") > turns_per_part)
    overflow = materialize(
        overflow.select(
            "conv_id",
            *_TURN_ORDER,
            _part_index(col("position"), turns_per_part).alias("part"),
        )
    )
    scratch.release(prefixes)

    turns_with_part = turns.join(overflow, ["conv_id", *_TURN_ORDER], "left").fillna(
        {"part": 0}
    )
    return _render_turns(turns_with_part.join(maximal, ["conv_id", "part"]), template)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = text_or_empty()
    rank = nullif(array_position(lit(list(_ROLE_ORDER)), role), lit(0))
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        coalesce(rank, lit(len(_ROLE_ORDER) + 1)).alias("role_rank"),
        unhex(
            substring(sha2(concat_ws(":", length(role), role, text), 256), 1, 32)
        ).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``position`` and exclusive (``before``) and inclusive (``through``) prefix hashes.

    A prefix hash is the running sum of 92-bit hashes of each turn and its position. Unlike a hash chain, a sum
    can be computed in slices, so even a skewed conversation with a third of all turns is spread across tasks.
    """
    digests = turns.select("conv_id", *_TURN_ORDER).distinct()
    numbered = OrderedGroups.of(
        digests, ["conv_id"], _TURN_ORDER, count_in=turns
    ).with_position("position")
    high, low = (xxhash64(lit(seed), "position", "digest") for seed in range(2))
    turn_hash = (
        high.cast("decimal(19,0)") * (1 << 28) + shiftrightunsigned(low, 36)
    ).cast("decimal(28,0)")
    return (
        numbered.with_running_sum("through", turn_hash)
        .to_frame()
        .withColumn("before", col("through") - turn_hash)
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_turns, n_copies)`` for distinct conversations that are not a prefix of a longer one.

    Both sides of the anti-join are deduplicated, so frequent hashes don't cause skew.
    """
    conversations = prefixes.groupBy("conv_id").agg(
        F.max("position").alias("n_turns"), max_by("through", "position").alias("hash")
    )
    deduplicated = conversations.groupBy("n_turns", "hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.where(col("position") > 1).select(
        (col("position") - 1).alias("n_turns"), col("before").alias("hash")
    )
    return deduplicated.join(
        proper_prefixes.distinct(), ["n_turns", "hash"], "left_anti"
    ).drop("hash")


def _part_index(position: Column, turns_per_part: int) -> Column:
    return floor((position - 1) / turns_per_part).cast("int")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER)
    is_duplicate = row_number().over(turn_window) > F.rank().over(turn_window)
    header = concat(
        lit(template.start), template.defused(translate("role", "\n", " ")), lit("\n")
    )
    body = concat(template.defused(col("text")), lit(template.end))
    span = struct((col("end") - length("body")).alias("start"), "end")
    rendered_turns = (
        turns.withColumn("is_repeat", is_duplicate)
        .where(~col("is_repeat"))
        .withColumn("body", body)
        .withColumn("piece", concat(header, "body", lit("\n")))
        .withColumn("end", F.sum(length("piece")).over(turn_window) - 1)
    )
    return rendered_turns.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        array_join(sort_array(collect_list(struct("end", "piece")))["piece"], "").alias(
            "text"
        ),
        sort_array(
            collect_list(when(col("role").isin(*template.trained_roles), span))
        ).alias("trained_spans"),
    )
