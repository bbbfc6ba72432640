"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import minhash, mixing, packing, repeats, toxicity
from tillhouse.llm.queries import MIX_CONFIG, toxicity_model
from tillhouse.llm.runtime import (
    WORD_PATTERN,
    configure_for_texts,
    read_documents,
    steps,
)
from tillhouse.llm.shingles import SimilarityConfig


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity_model(spark, sf_dir, is_usable=F.lit(True))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity, keeping the lowest doc_id per cluster and one copy of any duplicate rows."""
    configure_for_texts(spark)
    return minhash.drop_near_duplicates(
        docs, SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 200 bytes or more. Drop a document only if the removal leaves no words."""
    configure_for_texts(spark)
    deduped_df = repeats.remove_repeats(
        docs.select("text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_modified = F.size("removed_spans") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns["text"] = F.when(is_modified, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("kept_text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.where(
        ~is_modified | F.col("kept_text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep the original doc_id."""
    configure_for_texts(spark)
    return mixing.apply_mix(
        docs, mixing.plan_mix(mixing.measure_documents(docs), **MIX_CONFIG)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ``ids`` and position; ``packing.assemble_sequences`` combines them into examples."""
    configure_for_texts(spark)
    return packing.pack_pieces(packing.tokenize_pieces(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with steps() as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
