"""Queries that run each operator with its production settings on the full tables of a corpus folder.

The folder contains these Parquet tables:

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic (0 or 1), for a subset of the documents
- ``embeddings``: vec_id, embedding, label
- ``pages``: page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    embedding_join,
    minhash,
    mixing,
    packing,
    quality_rules,
    repeats,
    token_counts,
    url_filter,
)
from tillhouse.llm.labelled import fit_on_sample
from tillhouse.llm.quality_neighbours import NeighbourModel, score_quality
from tillhouse.llm.runtime import read_documents, read_table, utf8
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK
from tillhouse.session import create_literal_df

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
MIX_CONFIG = {"weights": (5, 2, 1), "budget_ratio": 1.5, "max_epochs": 2}
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.7

# Size limits for the classifiers' training samples.
TOXICITY_SAMPLE_LIMITS = {"max_documents": 16_000, "max_bytes": 32 * 2**20}
QUALITY_SAMPLE_LIMITS = {"max_documents": 6_000, "max_bytes": 32 * 2**20}


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.tokenize_pieces(read_documents(spark, folder))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and return per-document removal counts and a hash of the remaining bytes."""
    n_bytes = F.length(utf8("text")).cast("long")
    return repeats.remove_repeats(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return minhash.find_near_duplicates(
        read_documents(spark, folder), SimilarityConfig(threshold=0.85)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Pages that match no rule are allowed."""
    rules = create_literal_df(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(read_table(spark, folder, "pages"), rules)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and failed rules. ``base_failed`` means too short or too repetitive."""
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return embedding_join.find_similar_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document under ``MIX_CONFIG``."""
    plan = mixing.plan_mix(
        mixing.measure_documents(read_documents(spark, folder)), **MIX_CONFIG
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% ``held_out`` fold."""
    held_out = _in_fold(0, of=5)
    model = toxicity_model(spark, folder, ~held_out)
    return _select_predictions(
        score_toxicity(read_documents(spark, folder), model),
        held_out,
        TOXICITY_THRESHOLD,
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(read_documents(spark, folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a nearest-neighbour model trained without the 25% ``held_out`` fold."""
    held_out = _in_fold(2, of=4)
    model = fit_on_sample(
        NeighbourModel.train,
        *_read_documents_and_labels(spark, folder, ~held_out),
        "quality",
        **QUALITY_SAMPLE_LIMITS,
    )
    return _select_predictions(
        score_quality(read_documents(spark, folder), model), held_out, QUALITY_THRESHOLD
    )


def toxicity_model(
    spark: SparkSession, folder: str, is_usable: Column
) -> ToxicityModel:
    """Train a toxicity classifier on the labels that match the ``is_usable`` predicate."""
    return fit_on_sample(
        ToxicityModel.train,
        *_read_documents_and_labels(spark, folder, is_usable),
        "toxic",
        **TOXICITY_SAMPLE_LIMITS,
    )


def _read_documents_and_labels(
    spark: SparkSession, folder: str, is_usable: Column
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "documents"), read_table(
        spark, folder, "labels"
    ).where(is_usable)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
