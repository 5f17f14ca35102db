"""SQL expressions for bidder lists. Published lists are sorted by name so that equal sets compare as equal arrays."""

from __future__ import annotations


def first(ranked_bidders: str, count: int) -> str:
    """Return the top `count` bidders from a list ranked best first."""
    if count < 1:
        raise ValueError(f"a config needs at least one bidder, got {count}")
    return f"slice({ranked_bidders}, 1, {count})"


def top_n_sorted_by_name(ranked_bidders: str, count: int) -> str:
    return f"sort_array({first(ranked_bidders, count)})"


def to_comma_separated(bidders: str) -> str:
    return f"array_join({bidders}, ',')"


def from_comma_separated(text: str) -> str:
    return f"sort_array(array_distinct(split({text}, ',')))"


def sorted_difference(bidders: str, excluded: str) -> str:
    """Return the sorted bidders that are not in `excluded`. A null array is treated as empty."""
    return f"sort_array(array_except(coalesce({bidders}, array()), coalesce({excluded}, array())))"
