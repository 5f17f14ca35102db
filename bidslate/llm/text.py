"""SQL expressions and helpers for the `text` column, shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidslate.functions.literals import literal

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

TEXT_EXPR = "coalesce(text, '')"
WORDS_EXPR = f"regexp_extract_all({TEXT_EXPR}, {literal(NON_WHITESPACE + '+')}, 0)"

# A term is a run of ASCII letters, digits and non-ASCII characters. `TERMS_EXPR` lowercases A-Z only.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERMS_EXPR = f"regexp_extract_all(translate({TEXT_EXPR}, '{ascii_uppercase}', '{ascii_lowercase}'), {literal(TERM_PATTERN)}, 0)"

# Documents are ordered by id, with nulls last.
NULL_ID_RANK = 2**63 - 1
DOC_RANK_EXPR = f"coalesce(CAST(doc_id AS bigint), {NULL_ID_RANK}L)"


def has_word(line_expr: str) -> str:
    return f"({line_expr} RLIKE {literal(NON_WHITESPACE)})"


def unpack_with_text(
    df: DataFrame, text_expr: str, extra_columns: Mapping[str, str]
) -> DataFrame:
    """Flatten the `doc` struct, replacing `text`, recomputing `n_chars` if present and adding `extra_columns`.

    Operators pack their input into this struct to avoid name collisions with their working columns. Only entries in
    `extra_columns` overwrite an input column of the same name.
    """
    field_exprs = {"text": text_expr, **extra_columns}
    if "n_chars" in df.schema["doc"].dataType.names:
        field_exprs["n_chars"] = f"CAST(length({text_expr}) AS bigint)"
    doc = F.col("doc")
    for name, expr in field_exprs.items():
        doc = doc.withField(name, F.expr(expr))
    return df.select(doc.alias("doc")).select("doc.*")
