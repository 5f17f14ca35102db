"""Test the transducer against the SentencePiece library, and the length histogram against brute-force counts."""

from __future__ import annotations

import argparse
import math
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from bidslate.llm import jobs
from bidslate.llm.piece_model import PieceType, PieceModel
from bidslate.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from bidslate.llm.tokenizer import Tokenizer
from bidslate.llm.transducer import PieceTransducer
from tests.llm.corpora import to_multiset, get_physical_plan, random_text


def field(field_number: int, value: int | bytes) -> bytes:
    """Encode a short protobuf field. Fields appended to a serialized model override its existing values."""
    is_varint = isinstance(value, int)
    tag = field_number << 3 | (0 if is_varint else 2)
    tag_bytes = bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7])
    return tag_bytes + (bytes([value]) if is_varint else bytes([len(value)]) + value)


def encode_piece(
    text: str, score: float = 0.0, kind: PieceType = PieceType.NORMAL
) -> bytes:
    return field(
        1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + field(3, kind)
    )


def make_synthetic_model(model_type: int, byte_fallback: bool) -> bytes:
    """Build a serialized model of random pieces with many tied scores. Some pieces are unreachable by BPE merges."""
    rng = Random(model_type)
    vocab = dict.fromkeys(
        [
            *"ab▁=",
            *("".join(rng.choices("ab▁=.", k=rng.randint(2, 4))) for _ in range(150)),
        ]
    )
    pieces = [
        encode_piece("<unk>", kind=PieceType.UNKNOWN),
        *(encode_piece(text, -rng.randint(1, 12) / 2) for text in vocab),
    ]
    if byte_fallback:
        pieces += [
            encode_piece(f"<0x{byte:02X}>", kind=PieceType.BYTE) for byte in range(256)
        ]
    return (
        b"".join(pieces)
        + field(2, field(3, model_type) + field(35, int(byte_fallback)))
        + field(3, field(3, 1))
    )


def make_edge_case_texts() -> list[str]:
    rng = Random(1)
    fuzz_texts = [
        "".join(rng.choices("aabb  \n=-*.éе日😀\r;)", k=rng.randrange(60)))
        for _ in range(1500)
    ]
    edge_cases = [
        "",
        " ",
        "a" * 3000,
        " " * 77 + "x  y ",
        "▁a▁▁ b▁",
        "<s> </s><unk><0x41>",
    ]
    edge_cases += ["日本語😀𝔘\x00\r\n\t", "ＡＢ ﬁ e\u0301 ①\u3000x"]
    return [*edge_cases, *fuzz_texts, Path(argparse.__file__).read_text()[:20_000]]


MODELS = {
    "bpe": lambda base_proto: base_proto,
    "bpe with nfkc": lambda base_proto: base_proto
    + SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    + field(3, field(3, 1) + field(4, 1) + field(5, 1)),
    "bpe without leading space": lambda base_proto: base_proto + field(3, field(3, 0)),
    "irregular bpe": lambda _: make_synthetic_model(2, byte_fallback=True),
    "unigram": lambda _: make_synthetic_model(1, byte_fallback=True),
    "unigram without fallback": lambda _: make_synthetic_model(1, byte_fallback=False),
}


@pytest.mark.parametrize("name", MODELS)
def test_shortest_path_encoding_matches_sentencepiece(model_file, name):
    model_proto = MODELS[name](Path(model_file).read_bytes())
    texts = make_edge_case_texts()
    processor = SentencePieceProcessor(model_proto=model_proto)
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    token_ids = transducer.encode(pa.array(texts))
    assert token_ids.to_pylist() == processor.encode(texts)
    assert transducer.decode(token_ids).to_pylist() == [
        processor.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_rejects_model_with_unsupported_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            make_synthetic_model(1, False)
            + encode_piece("<mask>", kind=PieceType.USER_DEFINED)
        )


def test_encodes_and_decodes_edge_case_rows(spark, frame, model_file):
    long_text = random_text(Random(2), 60_000) + " " + "ab" * 5_000
    texts = [
        (1, None),
        (None, "no id"),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, "a▁b"),
    ]
    rows = [(*row, 0) for row in texts]
    tokenizer = Tokenizer(spark, model_file)
    processor = SentencePieceProcessor(model_file=model_file)
    encoded_df = tokenizer.encode(frame("doc_id int, text string, token_ids int", rows))
    assert "Exchange" not in get_physical_plan(encoded_df)
    actual = [
        (row.doc_id, tuple(row.token_ids), row.n_tokens, row.round_trips)
        for row in encoded_df.collect()
    ]
    expected_ids = [tuple(processor.encode(text or "")) for _, text, _ in rows]
    assert to_multiset(actual) == to_multiset(
        (row[0], ids, len(ids), row[0] != 5) for row, ids in zip(rows, expected_ids)
    )
    assert to_multiset(tokenizer.decode(encoded_df)) == to_multiset(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text, _ in rows
    )


def test_decodes_empty_invalid_and_incomplete_token_sequences(spark, frame, model_file):
    rows = [
        (0, None),
        (1, []),
        (2, [1, 2]),
        (3, [None, -5, 10**6]),
        (4, [3 + 0xE2, 3 + 0x82]),
    ]
    decoded_df = Tokenizer(spark, model_file).decode(
        frame("doc_id bigint, token_ids array<int>", rows)
    )
    unknown_text = SentencePieceProcessor(model_file=model_file).decode([0, 0, 0])
    assert dict(decoded_df.collect()) == {0: "", 1: "", 2: "", 3: unknown_text, 4: "��"}


def test_decoding_non_canonical_token_sequences_matches_sentencepiece(model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    rng = Random(4)
    pieces = ["<unk>", "<s>", "</s>", "▁", "▁▁", "▁a", "a"]
    pieces += [f"<0x{byte:02X}>" for byte in " ▁€".encode() + b"\xfd\xfe\xff"]
    token_ids = [
        processor.piece_to_id(rng.choices(pieces, k=rng.randint(1, 6)))
        for _ in range(30_000)
    ]
    transducer = PieceTransducer(PieceModel.parse(Path(model_file).read_bytes()))
    assert transducer.decode(pa.array(token_ids)).to_pylist() == [
        processor.decode(ids) for ids in token_ids
    ]


def test_histogram_totals_quantiles_and_truncation_match_brute_force(frame):
    rng = Random(3)
    raw_lengths = [
        None,
        0,
        10**6,
        *[7] * 100,
        *(rng.randrange(300) for _ in range(197)),
    ]
    lengths = sorted(length or 0 for length in raw_lengths)
    histogram_df = length_histogram(
        frame(
            "n_tokens bigint, n_docs string", [(length, "x") for length in raw_lengths]
        )
    )
    assert to_multiset(histogram_df) == to_multiset(
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(length for length in lengths if length > limit),
            sum(length <= limit for length in lengths) / 300,
            sum(min(length, limit) for length in lengths),
            300,
            sum(lengths),
        )
        for limit in set(lengths)
    )
    quantiles = {
        percent / 100: lengths[max(math.ceil(percent * 3) - 1, 0)]
        for percent in (0, 7, 50, 55, 99, 100)
    }
    assert dict(length_quantiles(histogram_df, list(quantiles)).collect()) == quantiles
    limits = (0, 7, 8, 128, 4096, 10**7)
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert to_multiset(truncated_totals(histogram_df, limits)) == to_multiset(
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    )


def test_empty_input_returns_no_token_ids_and_empty_histogram(
    spark, documents, model_file
):
    tokenizer = Tokenizer(spark, model_file)
    assert tokenizer.encode(documents([])).isEmpty()
    assert to_multiset(tokenizer.lengths(documents([None, ""]))) == to_multiset(
        [(0, 0), (1, 0)]
    )
    histogram_df = length_histogram(tokenizer.lengths(documents([])))
    assert histogram_df.isEmpty() and length_quantiles(histogram_df, [0.5]).isEmpty()
    assert truncated_totals(histogram_df, [8]).isEmpty()


def test_sample_corpus_token_ids_and_counts_match_sentencepiece(
    spark, sample_dir, model_file
):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = dict(
        zip(
            texts,
            SentencePieceProcessor(model_file=model_file).encode(list(texts.values())),
        )
    )
    encoded = jobs.encode_documents(spark, sample_dir).toArrow().to_pydict()
    assert dict(zip(encoded["doc_id"], encoded["token_ids"])) == expected and all(
        encoded["round_trips"]
    )
    histogram_rows = jobs.token_length_histogram(spark, sample_dir).collect()
    assert {(row.n_tokens,): row.n_docs for row in histogram_rows} == to_multiset(
        [len(ids)] for ids in expected.values()
    )
