"""Blocked Bloom filters stored as tables, so a filter of any size is built by an aggregation and probed by a join.

A filter has 2^`block_bits` blocks, each a row of `WORDS` 64-bit words. The top bits of an id's hash select its block,
where it sets two bits in every word. There are no false negatives, and the false positive rate is under 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.operators.relational import (
    aggregate,
    with_sql_columns,
    repartition_across_cores,
)
from bidslate.operators.skew import disable_broadcast

WORDS = 8
MAX_IDS_PER_BLOCK = 16

BLOCK_SCHEMA = "block_bits int, block bigint, " + ", ".join(
    f"word_{word} bigint" for word in range(WORDS)
)


def build_filters(hashes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one filter per value of `keys`, sized by id count, from a materialized table of distinct `id_hash` values.

    The sizes are broadcast, so `keys` must have low cardinality, such as the dates of a log. Empty blocks are omitted.
    """
    sizes = aggregate(
        hashes,
        keys,
        f"int(ceil(log2(ceil(count(*) / {MAX_IDS_PER_BLOCK})))) AS block_bits",
    )
    with_block = with_sql_columns(
        hashes.join(F.broadcast(sizes), list(keys)), block=_block("block_bits")
    )
    word_exprs = (
        f"bit_or({_word_mask_sql(word)}) AS word_{word}" for word in range(WORDS)
    )
    return aggregate(with_block, [*keys, "block_bits", "block"], *word_exprs)


def probe_filters(
    probes: DataFrame, filters: DataFrame, on: Sequence[str] = (), where: str = "TRUE"
) -> DataFrame:
    """Join each probe to the keys of every stored filter that matches the `on` columns and may contain its `id_hash`.

    Probes are shuffled once regardless of the number of filters. To allow this, the blocks of smaller filters are
    replicated to the resolution of the largest, in two steps so that no single task expands a whole filter.
    """
    max_block_bits = filters.selectExpr("coalesce(max(block_bits), 0)").first()[0]
    blocks = _split_blocks(
        repartition_across_cores(
            _split_blocks(filters, max_block_bits // 2), ["block"]
        ),
        max_block_bits,
    )
    might_contain = " AND ".join(
        f"(~word_{word} & mask_{word}) = 0" for word in range(WORDS)
    )
    masks = {f"mask_{word}": _word_mask_sql(word) for word in range(WORDS)}
    joined = with_sql_columns(probes, block=_block(max_block_bits), **masks).join(
        disable_broadcast(blocks), [*on, "block"]
    )
    return joined.filter(f"{where} AND {might_contain}").drop(
        "block_bits", "block", *masks, *(f"word_{n}" for n in range(WORDS))
    )


def _block(bits: str | int) -> str:
    return f"shiftrightunsigned(shiftrightunsigned(id_hash, 1), 63 - {bits})"


def _word_mask_sql(word: int) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(id_hash, {n}), {6 * word}) & 63))"
        for n in (1, 2)
    )


def _split_blocks(blocks: DataFrame, target_bits: int) -> DataFrame:
    extra_bits = f"greatest({target_bits} - block_bits, 0)"
    expanded = with_sql_columns(
        blocks,
        block=f"explode(sequence(shiftleft(block, {extra_bits}), shiftleft(block + 1, {extra_bits}) - 1))",
    )
    return with_sql_columns(expanded, block_bits=f"block_bits + {extra_bits}")
