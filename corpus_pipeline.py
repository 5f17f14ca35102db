"""Training corpus pipeline: toxicity filtering, line dedup, near-duplicate removal, source mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidslate.llm.jobs import (
    LONG_LINE_WORDS,
    TRAINING_MIX,
    load_tokenizer,
    read_table,
    train_toxicity,
)
from bidslate.llm.line_dedup import dedup_lines
from bidslate.llm.mixing import mix_documents
from bidslate.llm.near_dedup import drop_original_near_duplicates, drop_near_duplicates
from bidslate.llm.tables import materialize_result, temporary_tables
from bidslate.sources.files import Files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table in `sf_dir` and drop the documents it flags.

    A text of any length is scored by its most toxic passage. Null and empty texts are kept, duplicate rows get the
    same prediction, other columns pass through unchanged, and empty input gives empty output.
    """
    return train_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_duplicate_lines(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    long_line_words: int = LONG_LINE_WORDS,
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character, or one word for long lines.

    `long_line_words` sets the word count for a long line. Documents left blank are dropped, but texts that were
    already null or empty are kept. Duplicate rows get the same result, rows with a null id are ordered last, other
    columns pass through unchanged, and empty input gives empty output.
    """
    return dedup_lines(docs, drop_emptied=True, long_line_words=long_line_words)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Line deduplication leaves only the edited lines of a near duplicate, so documents are compared twice: by original
    text, if the `documents` table in `sf_dir` has it, and then by current text. Null and empty texts count as
    duplicates of each other, duplicate rows are reduced to one, other columns pass through unchanged, and empty input
    gives empty output.
    """
    if Files(spark, sf_dir).exists(f"{sf_dir}/documents.parquet"):
        docs = drop_original_near_duplicates(
            docs, read_table(spark, sf_dir, "documents")
        )
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents to meet each source's word budget. Upsampled copies keep their id.

    A null source is treated like any other, and null and empty texts contribute no words. Duplicate rows are counted
    separately, other columns pass through unchanged, and empty input gives empty output.
    """
    return mix_documents(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text into one row of SentencePiece ids. Null and empty texts produce no ids."""
    return load_tokenizer(spark).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet for the next one to read.

    Null and empty texts pass the first two stages, count as duplicates of each other in the third, and contribute no
    words to the mix. The third stage also reduces duplicate rows to one. Extra columns pass through unchanged until
    tokenization, and an empty table stays empty throughout.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
