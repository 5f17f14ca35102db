"""Test that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from bidslate.llm.jobs import read_table
from bidslate.llm.tables import materialize_result
from tests.llm.corpora import to_multiset, random_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def test_each_stage_transforms_previous_stage_output(
    spark, frame, tmp_path, model_file
):
    rng = Random(1)
    texts = {n: f"{random_text(rng, 150)}\nShare this page" for n in range(300)}
    # Made-up insults for the test.
    toxic_texts = {
        n: f"{random_text(rng, 100)} you grizzling snurkwit" for n in range(300, 360)
    }
    near_duplicate = texts[0].replace(" ", " other ", 1)
    texts |= toxic_texts | {
        360: texts[1],
        361: near_duplicate,
        362: None,
        363: "",
        364: random_text(rng, 30_000),
    }
    texts[365] = texts[2].replace(" ", " two others ", 1)
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], None, "clash")
        for n, text in texts.items()
    ]
    docs_df = frame(SCHEMA, [*rows, rows[5]])
    labels_df = frame(
        "doc_id bigint, toxic int",
        [(n, int(n in toxic_texts)) for n in range(0, 360, 2)],
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == frame(SCHEMA, []).schema.simpleString()
        docs_df = materialize_result(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["toxicity"].keys() == texts.keys() - toxic_texts
    assert id_counts["toxicity"] - id_counts["line_dedup"] == {360: 1, 361: 1}
    assert [
        row.doc_id for row in outputs["line_dedup"] if "Share" in (row.text or "")
    ] == [0]
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {5: 1, 363: 1, 365: 1}
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 2
        and max(id_counts["mixing"].values()) == 2
    )
    processor = SentencePieceProcessor(model_file=model_file)
    decoded = (
        (row.doc_id, processor.decode(row.token_ids))
        for row in outputs["sentencepiece"]
    )
    assert to_multiset(decoded) == to_multiset(
        (row.doc_id, row.text) for row in outputs["mixing"]
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "mixing"])
def test_stage_output_supports_column_pruning(spark, sample_dir, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    full_rows = result_df.collect()
    for columns in (
        ["doc_id", "source"],
        ["doc_id", "lang", "source"],
        ["text", "lang", "source"],
    ):
        assert to_multiset(result_df.select(columns)) == to_multiset(
            [row[column] for column in columns] for row in full_rows
        )


def test_empty_input_returns_no_rows(spark, frame, tmp_path):
    frame(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id bigint, toxic int", []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_removes_near_duplicates_with_edited_lines_before_tokenization(
    spark, frame, tmp_path
):
    rng = Random(2)
    originals = [[random_text(rng, 20) for _ in range(30)] for _ in range(40)]
    near_duplicates = [
        [
            random_text(rng, 3) + line[25:] if i % 12 == 0 else line
            for i, line in enumerate(lines)
        ]
        for lines in originals[:10]
    ]
    rows = [
        (n, "\n".join(lines), "en", "web", None, None)
        for n, lines in enumerate(originals + near_duplicates)
    ]
    frame(SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id bigint, toxic int", []).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(range(40))
