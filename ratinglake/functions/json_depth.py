"""Guard against JSON that is nested too deeply for Spark's recursive variant parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Deeper nesting could overflow an executor's stack.
MAX_VARIANT_DEPTH = 1_000

# JSON nested deeper than _SAFE_DEPTH is truncated to _READ_DEPTH, beyond which no field is ever read.
_SAFE_DEPTH = MAX_VARIANT_DEPTH // 2
_READ_DEPTH = 8

_TOKENIZE_SQL = r"""regexp_extract_all(text, r'[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++', 0)"""
_NEXT_DEPTH_SQL = "state.depth + CASE WHEN piece IN ('[', '{') THEN 1 WHEN piece IN (']', '}') THEN -1 ELSE 0 END"
_TRUNCATE_SQL = f"""
    CASE
        WHEN octet_length(text) - octet_length(replace(replace(text, '['), '{{')) > {_SAFE_DEPTH} AND aggregate(
            {_TOKENIZE_SQL},
            named_struct('depth', 0, 'most', 0),
            (state, piece) -> named_struct('depth', {_NEXT_DEPTH_SQL}, 'most', greatest(state.depth, state.most))
        ).most > {_SAFE_DEPTH}
        THEN aggregate(
            {_TOKENIZE_SQL},
            named_struct('depth', 0, 'kept', ''),
            (state, piece) -> named_struct(
                'depth', {_NEXT_DEPTH_SQL},
                'kept', IF(least(state.depth, {_NEXT_DEPTH_SQL}) <= {_READ_DEPTH}, state.kept || piece, state.kept)
            )
        ).kept
    END"""


def truncate_deep_json(json_column: str) -> Column:
    """Return the JSON with deeply nested arrays and objects emptied, or null unless it exceeds the safe depth."""
    truncate_expr = f"transform(array(try_validate_utf8(string(`{json_column}`))), text -> {_TRUNCATE_SQL})[0]"
    return expr(
        f"IF(octet_length(`{json_column}`) > {_SAFE_DEPTH}, {truncate_expr}, NULL)"
    )
