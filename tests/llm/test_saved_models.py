"""Test that saved search indexes and whitening models match the originals and are never overwritten."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import AnalysisException

from bidslate.llm.lexical_search import Bm25, SketchIndex
from bidslate.llm.max_sketch import MaxSketch
from bidslate.llm.whitening import WhiteningModel
from tests.llm.corpora import to_multiset


def test_saved_index_preserves_config(spark, frame, documents, tmp_path):
    rng, index_dir = Random(1), str(tmp_path)
    texts = [
        None,
        "",
        *(
            " ".join(f"w{rng.randrange(60)}" for _ in range(size))
            for size in range(1, 80)
        ),
    ]
    queries_df = frame(
        "query_id bigint, text string", [(1, "w1 w2"), (2, "W59 unknown")]
    )
    index = SketchIndex.build(documents(texts), Bm25(12, 75), MaxSketch(2, 1))
    index.save(index_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(index_dir)
    results_df = SketchIndex.open(spark, index_dir).search(queries_df, 5)
    assert results_df.count() == 10 and to_multiset(results_df) == to_multiset(
        index.search(queries_df, 5)
    )


@pytest.mark.parametrize("count", [0, 50])
def test_saved_whitening_model_matches_fitted_model_on_unseen_vectors(
    spark, frame, tmp_path, count
):
    rng = Random(1)
    model_path = str(tmp_path / "model.npz")
    vectors = [
        ([rng.randrange(100 * scale) for scale in (1, 2, 3)],) for _ in range(count + 5)
    ]
    fitted_model = WhiteningModel.fit(frame("vector array<bigint>", vectors[:count]), 2)
    fitted_model.save(spark, model_path)
    with pytest.raises(FileExistsError):
        fitted_model.save(spark, model_path)
    loaded_model = WhiteningModel.open(spark, model_path)
    unseen_df = frame("vector array<bigint>", [*vectors[count:], (None,)])
    assert (loaded_model.count, loaded_model.explained.tolist()) == (
        count,
        fitted_model.explained.tolist(),
    )
    assert (
        loaded_model.transform(unseen_df).collect()
        == fitted_model.transform(unseen_df).collect()
    )
