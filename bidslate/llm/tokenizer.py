"""Encode documents to SentencePiece token ids and decode them back, without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bidslate.llm.batches import Batches, map_batches, slice_batches
from bidslate.llm.piece_model import PieceType, PieceModel
from bidslate.llm.transducer import PieceTransducer, compile_model
from bidslate.sources.files import Files

MAX_MODEL_BYTES = 64 * 2**20
ENCODE_SLICE_BYTES = 4 * 2**20


class Tokenizer:
    """A SentencePiece model, loaded from any Spark-accessible file system and broadcast to the executors.

    Every DataFrame method returns one row per input row, including duplicates and null ids, and ignores other columns.
    Empty input gives an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        files = Files(spark, model_file)
        if files.size_in_bytes(model_file) > MAX_MODEL_BYTES:
            raise ValueError(f"{model_file} is too large to be a SentencePiece model")
        model_bytes = files.read_bytes(model_file)
        model = PieceModel.parse(model_bytes)
        self.vocabulary_size = len(model.pieces)
        self.control_ids = model.ids_of(PieceType.CONTROL)
        self._model = spark.sparkContext.broadcast(model_bytes)

    def transducer(self) -> PieceTransducer:
        """Return the compiled model, for use by other operators that encode or decode on the executors."""
        return compile_model(self._model.value)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize `text`, returning `doc_id`, `token_ids`, `n_tokens` and `round_trips`.

        The ids match the SentencePiece library's output for the full text. Null or empty text produces no tokens.
        `round_trips` is true if decoding the ids reproduces the text. It is false if normalisation changes the
        text, or if the text contains U+2581, SentencePiece's whitespace marker.
        """
        broadcast_model = self._model

        def encode_batches(batches: Batches) -> Batches:
            transducer = compile_model(broadcast_model.value)
            for batch in slice_batches(batches, "text", ENCODE_SLICE_BYTES):
                token_ids = transducer.encode(batch["text"])
                round_trips = pc.equal(transducer.decode(token_ids), batch["text"])
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        token_ids,
                        token_ids.value_lengths().cast(pa.int64()),
                        round_trips,
                    ],
                    ["doc_id", "token_ids", "n_tokens", "round_trips"],
                )

        schema = (
            "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trips boolean"
        )
        return map_batches(_texts(docs_df), encode_batches, schema)

    def lengths(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `n_tokens` as in `encode`, without the cost of serializing the token ids to Spark."""
        broadcast_model = self._model

        def count_tokens(batches: Batches) -> Batches:
            transducer = compile_model(broadcast_model.value)
            for batch in slice_batches(batches, "text", ENCODE_SLICE_BYTES):
                lengths = (
                    transducer.encode(batch["text"]).value_lengths().cast(pa.int64())
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

        return map_batches(
            _texts(docs_df), count_tokens, "doc_id bigint, n_tokens bigint"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids`, returning `doc_id` and `text`.

        A null or empty list decodes to an empty string. Control ids produce no output, null and out-of-vocabulary
        ids decode to the unknown token's surface form, and byte ids that are not valid UTF-8 decode to U+FFFD.
        """
        broadcast_model = self._model

        def decode_batches(batches: Batches) -> Batches:
            transducer = compile_model(broadcast_model.value)
            for batch in slice_batches(batches, "token_ids"):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "text": transducer.decode(batch["token_ids"]),
                    }
                )

        token_ids_df = encoded_df.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id", "token_ids"
        )
        return map_batches(token_ids_df, decode_batches, "doc_id bigint, text string")


def _texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )
