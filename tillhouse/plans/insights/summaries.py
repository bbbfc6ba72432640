"""Two-sentence customer summaries and the language model prompts used to generate them."""

from collections.abc import Callable
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS
from tillhouse.operators.history import get_current_rows
from tillhouse.plans.marts.segments import refresh_segments_mart
from tillhouse.plans.star.holds import released_rows
from tillhouse.sources.warehouse import Warehouse

# Takes a batch of prompts and returns one response per prompt. Runs on the executors.
TextModel = Callable[[list[str]], list[str]]

# The placeholders are segment, lifetime value and loyalty tier. The prompt contains no PII.
PROMPT_TEMPLATE = "You are a retail analyst. In 2 sentences, summarise this customer: Segment: %s, LTV: $%.2f, Loyalty tier: %s"

SEGMENT_ADVICE = {
    "champion": "They ordered recently and are among the most valuable, so they are worth rewarding.",
    "promising": "They ordered recently but have not spent much yet, so there is room to grow.",
    "at_risk": "They have been valuable but have not ordered lately, so they are worth winning back.",
    "dormant": "They have neither ordered lately nor spent much, so low-cost contact suits them best.",
}


def with_prompts(segments_df: DataFrame, customer_history_df: DataFrame) -> DataFrame:
    """Add the current ``loyalty_tier`` and the ``prompt``, which is null if the tier is unknown."""
    tiers_df = get_current_rows(customer_history_df, "customer_id").selectExpr(
        "customer_id", "customer_tier AS loyalty_tier"
    )
    prompt = F.format_string(
        PROMPT_TEMPLATE, "rfm_segment", "lifetime_value", "loyalty_tier"
    )
    return segments_df.join(tiers_df, "customer_id", "left").withColumn(
        "prompt", F.when(F.col("loyalty_tier").isNotNull(), prompt)
    )


def template_summary() -> Column:
    """Build a templated summary from the same columns as the prompt."""
    advice_map = F.create_map(
        *(F.lit(text) for entry in SEGMENT_ADVICE.items() for text in entry)
    )
    return F.format_string(
        "This customer is in the %s segment, with a lifetime value of $%.2f and %s. %s",
        F.expr("replace(rfm_segment, '_', '-')"),
        "lifetime_value",
        F.expr(
            "ifnull('the ' || lower(trim(loyalty_tier)) || ' loyalty tier', 'no known loyalty tier')"
        ),
        advice_map[F.col("rfm_segment")],
    )


def model_summary(model: TextModel) -> Column:
    """Return the model's response to the ``prompt`` column. Null prompts are not sent to the model."""

    @F.pandas_udf("string")
    def generate_summaries(prompts: pd.Series) -> pd.Series:
        non_null_prompts = prompts.dropna()
        responses = model(non_null_prompts.tolist()) if len(non_null_prompts) else []
        return pd.Series(responses, index=non_null_prompts.index, dtype=object).reindex(
            prompts.index
        )

    return generate_summaries("prompt")


def summarise_customers(
    warehouse: Warehouse, as_of: date | None, model: TextModel | None = None
) -> DataFrame:
    """Write ``summary`` and ``summary_source`` to the segments mart, and return the updated mart."""
    segments_df = refresh_segments_mart(warehouse, as_of).drop(
        "summary", "summary_source"
    )
    generated_summary = model_summary(model) if model else F.expr("string(NULL)")
    summaries_df = (
        with_prompts(segments_df, released_rows(warehouse, CUSTOMERS))
        .withColumn("generated", generated_summary)
        .select(
            *segments_df.columns,
            F.coalesce("generated", template_summary()).alias("summary"),
            F.expr("if(generated IS NULL, 'template', 'model') AS summary_source"),
        )
    )
    mart = warehouse.table("mart_customer_segments")
    return mart.overwrite(summaries_df, mart.marks | {"summarised": 1}).read()


def restore_summaries(warehouse: Warehouse, as_of: date | None) -> None:
    """Backfill summaries from the template if the segments mart had them and has since been rebuilt."""
    mart = warehouse.table("mart_customer_segments")
    if "summary" in mart.read().columns and "summarised" not in mart.marks:
        summarise_customers(warehouse, as_of)


def customer_narrative_prompts(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Write a summary prompt for every segmented customer, for use by a downstream language model."""
    warehouse = Warehouse.open(spark, folder)
    prompts_df = with_prompts(
        refresh_segments_mart(warehouse, as_of), released_rows(warehouse, CUSTOMERS)
    )
    table = warehouse.table("narrative_prompts")
    return table.overwrite(
        prompts_df.select("customer_id", "rfm_segment", "loyalty_tier", "prompt")
    ).read()


def customer_narrative_generation(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    model: TextModel | None = None,
) -> DataFrame:
    """Store a two-sentence summary of every customer in the segments mart.

    The library does not bundle a language model. Without a ``model``, and for customers without a prompt, the
    summary falls back to a template; ``summary_source`` records which was used.
    """
    mart_df = summarise_customers(Warehouse.open(spark, folder), as_of, model)
    return mart_df.select("customer_id", "rfm_segment", "summary", "summary_source")
