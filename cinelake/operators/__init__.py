"""Reusable DataFrame operators used by the catalogue questions."""

from cinelake.operators.counting import counts, histogram, with_share
from cinelake.operators.joins import bounded_broadcast, hot_key_join, lookup
from cinelake.operators.ranking import global_rank, rank_small, top_per_group, top_rows
from cinelake.operators.stats import approx_quartiles, box_stats, describe, median_by, narrowed_quantiles, value_histogram
from cinelake.operators.upsert import keyed_upsert, latest_per_key

__all__ = [
    "counts", "histogram", "with_share",
    "bounded_broadcast", "hot_key_join", "lookup",
    "global_rank", "rank_small", "top_per_group", "top_rows",
    "approx_quartiles", "box_stats", "describe", "median_by", "narrowed_quantiles", "value_histogram",
    "keyed_upsert", "latest_per_key",
]
