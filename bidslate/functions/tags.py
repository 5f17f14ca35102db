"""SQL expressions for parsing an auction's `key=value` tags."""

from __future__ import annotations

import re
from collections.abc import Sequence

from bidslate.functions.literals import literal

# Tag keys required for an auction's cohort, the traffic table and the experiment tables, respectively.
COHORT_TAGS = ("floors_rtt", "fs_session_id")
TRAFFIC_TAGS = ("fs_testgroup", *COHORT_TAGS)
EXPERIMENT_TAGS = ("fs_auction_id", "fs_clientservermask", *TRAFFIC_TAGS)


def join_tags(tags: str) -> str:
    """Concatenate tags with newlines, since one compiled regex search is faster than iterating over the array."""
    return f"concat_ws('\\n', {tags})"


def extract_tag_value(joined_tags: str, key: str) -> str:
    """Extract the rest of the line after the first `key=` anywhere in the `join_tags` output, or null if absent."""
    # Capture the equals sign to distinguish an empty value from a missing key.
    pattern = literal(re.escape(key) + r"(=[^\n]*)")
    return f"substr(nullif(regexp_extract({joined_tags}, {pattern}, 1), ''), 2)"


def has_required_tag_count(tags: str, keys: Sequence[str]) -> str:
    """Check that at least `len(keys)` tags start with one of the keys. Duplicates count; the result is never null."""
    matches_any_key = " OR ".join(
        f"startswith(tag, {literal(key + '=')})" for key in keys
    )
    return f"coalesce(size(filter({tags}, tag -> {matches_any_key})) >= {len(keys)}, FALSE)"


def try_parse_bigint(text: str) -> str:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Anything else returns null."""
    return f"IF({text} RLIKE r'^ *[+-]?[0-9]+ *\\z', try_cast({text} AS bigint), NULL)"
