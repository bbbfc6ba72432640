"""Helpers for building small test corpora. All words, including the toxic ones, are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.pretokens import DEFAULT_TOKENIZER
from tillhouse.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tor", "wen", "dé", "pü", "ri", "as", "on")
TOXIC_WORDS = ("grobnitz", "zurgwalt", "blixfarb")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "score",
    "kept",
    "node",
    "version",
    "copies",
    "length",
    "start",
    "offset",
    "spans",
    "host",
    "path",
    "count",
    "n_words",
    "n_tokens",
    "fingerprint",
    "quality",
    "content",
    "odd.name",
)


def generate_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(
    text: str, n_words: int, seed: object, replacements: Sequence[str] = ()
) -> str:
    """Return ``text`` with ``n_words`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = (
            rng.choice(replacements) if replacements else f"x{rng.randrange(10**6)}"
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else None,
            row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return create_literal_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(corpus_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def to_binary_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
