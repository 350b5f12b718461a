"""Reusable column expressions: parsing the dumps' text, formatting for display, binning."""

from cinelake.functions.bins import VOTE_EDGES, VOTE_LABELS, floor_bin, vote_bin
from cinelake.functions.text import (
    decimal_text,
    joined_entries,
    missing,
    money_text,
    one_decimal,
    plain_int,
    split_list,
)

__all__ = [
    "VOTE_EDGES", "VOTE_LABELS", "floor_bin", "vote_bin",
    "decimal_text", "joined_entries", "missing", "money_text", "one_decimal", "plain_int", "split_list",
]
