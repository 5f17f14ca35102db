"""Test that multi-level (relayed) and direct shuffles produce the same document frequencies."""

from __future__ import annotations

from random import Random

from bidslate.llm import shingle_vectors
from bidslate.llm.shingle_vectors import SimilarityConfig
from bidslate.llm.tables import materialize_result
from tests.llm.corpora import random_text


def test_two_relay_levels_preserve_vectors_and_bound_fan_out_per_chunk(
    frame, monkeypatch
):
    rng = Random(1)
    footer = random_text(rng, 12)
    passages = [random_text(rng, 80) for _ in range(40)]
    texts = [
        "",
        "?",
        *(f"{rng.choice(passages)} {footer} {random_text(rng, 3)}" for _ in range(100)),
    ]
    docs_df = frame(
        "node bigint, text string, text_bytes int",
        [(n, text, len(text)) for n, text in enumerate(texts)],
    )
    direct_rows = shingle_vectors.build_shingle_vectors(
        docs_df, SimilarityConfig(), materialize_result
    ).collect()

    monkeypatch.setattr(shingle_vectors, "CHUNK_BYTES", sum(map(len, texts)) // 30)
    monkeypatch.setattr(shingle_vectors, "MAX_FAN_OUT", 3)
    materialized_dfs = []
    relayed_df = shingle_vectors.build_shingle_vectors(
        docs_df,
        SimilarityConfig(),
        lambda df: materialized_dfs.append(materialize_result(df))
        or materialized_dfs[-1],
    )
    assert (
        sorted(relayed_df.collect()) == sorted(direct_rows)
        and 50 < len(direct_rows) < 100
    )
    level_dfs = [
        df.select("chunk", "bucket").distinct()
        for df in materialized_dfs
        if "relay" in df.columns
    ]
    max_fan_outs = [
        level_df.groupBy("chunk").count().selectExpr("max(count)").first()[0]
        for level_df in level_dfs
    ]
    assert max_fan_outs == [3, 3]
