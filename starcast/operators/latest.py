"""Latest record per key: later lines replace earlier ones.

Implemented as a hash aggregate with ``max_by`` over the order column, so
the map side keeps one candidate per key before the shuffle (partial
aggregation) and a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: str = "line_no",
                  with_count: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order``.

    Rows that tie on ``order`` must be copies (the tables promise this for
    ``line_no``), so the pick is deterministic. With ``with_count`` the
    number of rows per key is added as ``n_records``.
    """
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*rest), F.col(order)).alias("_r")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_records"))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_r.*", *(["n_records"] if with_count else []))
    return out
