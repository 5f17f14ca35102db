"""Test source mixing against a reference budget allocation, and the helpers for skewed groups."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle
from random import Random

import pytest

from bidslate.llm import jobs
from bidslate.llm.groups import salted_join, add_running_totals
from bidslate.llm.mixing import MixConfig, mix_documents, plan_mix, word_counts
from bidslate.llm.tables import temporary_tables
from tests.llm.corpora import (
    to_multiset,
    get_physical_plan,
    random_text,
    uses_python_udf,
)


def compute_expected_targets(sizes: dict, weights: dict, config: MixConfig) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped and weight
        }
        remaining_budget = config.scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: config.max_epochs * sizes[s]
            for s, share in shares.items()
            if share > config.max_epochs * sizes[s]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | shares
        capped |= newly_capped


def assert_meets_budgets(rows: list, config: MixConfig) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    truncated_counts = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        truncated_counts[row.source] += bool(row.size and row.taken % row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    has_named_weights = isinstance(config.weights, dict)
    weights = (
        {s: config.weights.get(s, 0) for s in sizes}
        if has_named_weights
        else dict(zip(sorted_sources, cycle(config.weights)))
    )
    targets = compute_expected_targets(sizes, weights, config)
    for row in rows:
        epochs = sampled_sizes[row.source] // max(sizes[row.source], 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            epochs * row.size
            <= row.taken
            <= min(epochs + 1, config.max_epochs) * row.size
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 0.5 + 1e-6
        and truncated_counts[source] <= 1
        for source in sizes
    )


@pytest.mark.parametrize(
    "mix",
    [
        jobs.TRAINING_MIX,
        MixConfig({"hot": 1, None: 3, "é": 0.5}, 0.4, 3),
        MixConfig((1,), scale=9),
    ],
)
def test_plan_meets_source_budgets_regardless_of_partitioning(frame, mix):
    rng = Random(1)
    sources = ["hot"] * 6 + [None, "", "B", "a", "é", "￮", "😀"]
    rows = [(n, rng.choice(sources), rng.randrange(200), 0) for n in range(900)]
    rows += [(None, "a", 40, 0)] * 3 + [
        (5, "hot", None, 0),
        (901, "hollow", 0, 0),
        (902, "B", 10**5, 0),
    ]
    sizes_df = frame("doc_id bigint, source string, size bigint, taken int", rows)
    plan_df = plan_mix(sizes_df, mix)
    assert not uses_python_udf(plan_df) and "SinglePartition" not in get_physical_plan(
        plan_df
    )
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows)
    assert_meets_budgets(plan_rows, mix)
    assert to_multiset(plan_mix(sizes_df.repartition(5), mix)) == to_multiset(plan_rows)


def test_mixed_corpus_word_counts_match_plan(frame):
    rng = Random(2)
    texts = [None, "", " \n", random_text(rng, 30_000)]
    texts += [" " + random_text(rng, 99).replace("ba ", "ba\n\t") for _ in range(600)]
    rows = [(n, text, "abc"[n % 3], 0, "clash") for n, text in enumerate(texts)]
    docs_df = frame(
        "doc_id bigint, text string, source string, n_chars bigint, taken string", rows
    )
    mixed_df = mix_documents(docs_df, jobs.TRAINING_MIX, epoch_as="epoch")
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    mixed_rows = mixed_df.collect()
    words_per_doc = Counter()
    for row in mixed_rows:
        assert texts[row.doc_id].startswith(row.text) and (row.n_chars, row.taken) == (
            len(row.text),
            "clash",
        )
        words_per_doc[row.doc_id] += len(row.text.split())
    assert max(Counter((row.doc_id, row.epoch) for row in mixed_rows).values()) == 1
    plan_rows = plan_mix(word_counts(docs_df), jobs.TRAINING_MIX).collect()
    assert words_per_doc == {row.doc_id: row.taken for row in plan_rows if row.taken}


def test_empty_input_returns_no_rows(frame):
    assert mix_documents(
        frame("doc_id bigint, text string, source string", []), jobs.TRAINING_MIX
    ).isEmpty()


def test_sample_corpus_meets_source_budgets(spark, sample_dir):
    assert_meets_budgets(
        jobs.source_mix(spark, sample_dir).collect(), jobs.TRAINING_MIX
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_running_totals_accumulate_across_range_partitions(spark, uncoalesced):
    with temporary_tables(spark) as materialize:
        totals_df = add_running_totals(
            spark.range(500), ["id"], {"before": "id"}, materialize
        )
        assert dict(totals_df.collect()) == dict(
            enumerate(accumulate(range(499), initial=0))
        )


def test_salted_join_spreads_skewed_key_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(8000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS family")
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("family").count().toDF("family", "members"),
        "family",
        "id",
    )
    partition_sizes = to_multiset(joined_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 2200
