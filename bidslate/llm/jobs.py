"""Jobs that run each corpus operator with production settings on a directory of `<name>.parquet` tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `embeddings` (vec_id,
embedding), `pages` (page_id, url, html), `benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bidslate.functions.literals import is_one_of, literal
from bidslate.llm.chat import ChatFormatter
from bidslate.llm.lexical_search import Bm25, SketchIndex
from bidslate.llm.license_templates import BASE_PHRASES, TEMPLATES
from bidslate.llm.licenses import scan_licenses
from bidslate.llm.line_dedup import dedup_lines
from bidslate.llm.mixing import MixConfig, plan_mix, word_counts
from bidslate.llm.near_dedup import near_duplicate_classes
from bidslate.llm.quality import score_quality
from bidslate.llm.shingle_vectors import SimilarityConfig
from bidslate.llm.token_counts import length_histogram
from bidslate.llm.tokenizer import Tokenizer
from bidslate.llm.toxicity import ToxicityModel
from bidslate.llm.vector_search import PivotIndex, quantize
from bidslate.llm.warc import WarcArchive
from bidslate.llm.whitening import WhiteningModel
from bidslate.operators.relational import with_sql_columns
from bidslate.sources.warehouse import create_temp_dir

MODEL_NAME = "piece_bpe_32k.model"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)

# Lines with at least this many words are duplicates if they differ by one word. In shorter lines, one word can
# change the meaning.
LONG_LINE_WORDS = 12

# Hold out 20% of documents from training to evaluate the classifier.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, FALSE)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_tokenizer(spark: SparkSession, model_file: str | None = None) -> Tokenizer:
    """Load a tokenizer, defaulting to `MODEL_NAME` in the directory set by the TOKENIZER_DIR environment variable."""
    return Tokenizer(
        spark,
        model_file
        or f"file://{Path(os.environ['TOKENIZER_DIR'], MODEL_NAME).absolute()}",
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the training split. Negative labels are used only to estimate the class prior."""
    train_labels = labels.filter(f"NOT {IS_HELD_OUT}")
    prior = train_labels.selectExpr("avg(CAST(toxic = 1 AS int))").first()[0] or 0.0
    return ToxicityModel.train(
        docs.filter(f"NOT {IS_HELD_OUT}"), train_labels.filter("toxic = 1"), prior
    )


def encode_documents(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return load_tokenizer(spark, model_file).encode(
        read_table(spark, data_dir, "documents")
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    max_edits: int = 1,
    long_line_words: int | None = LONG_LINE_WORDS,
) -> DataFrame:
    """Remove from each document the lines that are within `max_edits` character edits of an earlier line.

    Lines with at least `long_line_words` words are also removed if within `max_edits` word edits of an earlier line.
    """
    docs = read_table(spark, data_dir, "documents")
    return dedup_lines(
        docs, max_edits, count_as="n_removed_lines", long_line_words=long_line_words
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base license phrase count and positions, detected licenses, and highest similarity."""

    def labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    is_base = is_one_of("match.template", map(TEMPLATES.index, BASE_PHRASES))
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES)
    return with_sql_columns(
        scanned, base=f"filter(matches, match -> {is_base})"
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{labels_expr('base')} AS base_labels",
        f"{labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the `k` nearest neighbors by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale)
    return PivotIndex.build(vectors).search(
        vectors.filter(f"vec_id % {query_every} = 0"), k
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition and symbol counts, quality probability, and whether it passes the filter."""
    return score_quality(read_table(spark, data_dir, "documents")).drop("votes")


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), similarity)


def token_length_histogram(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return the document count and quantile for each token length, and the tokens retained at that context limit."""
    return length_histogram(
        load_tokenizer(spark, model_file).lengths(
            read_table(spark, data_dir, "documents")
        )
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, mix: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_mix(word_counts(read_table(spark, data_dir, "documents")), mix)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in `folder` (a temporary directory by default) and read the records back."""
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), folder or create_temp_dir(spark)
    )
    digest_expr = "IF(record_type = 'response', sha2(payload, 256), payload_digest) AS payload_digest"
    return archive.read().selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to", "record_id"
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, *, k: int = 50, ranking: Bm25 = Bm25()
) -> DataFrame:
    """Return the top `k` documents by BM25 score for each benchmark item, as the likeliest sources of contamination."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    index = SketchIndex.build(read_table(spark, data_dir, "documents"), ranking)
    return index.search(queries, k).withColumnRenamed("query_id", "item_id")


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 16,
    scale: int = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Quantize each embedding element c to floor(scale * c) + offset, whiten, and return one row per component.

    `deviation` is n^2 times the squared distance from the mean of the n distinct vectors. It is exact, or null on
    64-bit overflow. An embedding with an element that overflows 64 bits is treated as non-finite.
    """
    scaled_expr = f"{literal(scale)} * double(entry)"
    quantized_expr = f"transform(embedding, entry -> IF(abs({scaled_expr}) < {2**62}D, floor({scaled_expr}) + {literal(offset)}, NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantized_expr} AS vector"
    )
    model = WhiteningModel.fit(vectors, components)
    n = literal(model.count)
    sums_expr = f"try_cast({literal(model.sums.tolist())} AS array<bigint>)"
    centered_expr = f"zip_with(vector, {sums_expr}, (entry, total) -> try_subtract(try_multiply({n}, entry), total))"
    deviation_expr = f"aggregate({centered_expr}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    whitened = model.transform(
        with_sql_columns(vectors, deviation=deviation_expr), into="vector"
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(vector) AS (place, whitened)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{n} AS n",
        "deviation",
        "whitened",
        f"get(CAST({literal(model.explained.tolist())} AS array<double>), place) AS explained",
        f"{literal(model.identity_error)} AS identity_error",
    )


def chat_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    model_file: str | None = None,
    max_tokens: int | None = None,
) -> DataFrame:
    """Format conversations as token prefix trees, with position ids, attention intervals and loss masks."""
    formatter = ChatFormatter(load_tokenizer(spark, model_file))
    return formatter.format(
        read_table(spark, data_dir, "conversations"), max_tokens=max_tokens
    )


def chat_digests(turns: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """Round-trip conversations through the formatter and return sizes and digests to validate against the source."""
    formatter = ChatFormatter(load_tokenizer(turns.sparkSession, model_file))
    return formatter.read_back(formatter.format(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "n_tokens",
        "tree_id",
    )
