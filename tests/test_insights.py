import json
from datetime import date

from tests.support.tables import assert_rows_equal, run_sql_definition, collect_rows
from tillhouse.plans.insights.movers import (
    build_narratives,
    nightly_insight_narrative,
    nightly_metric_movers,
)
from tillhouse.plans.insights.summaries import (
    SEGMENT_ADVICE,
    customer_narrative_generation,
)
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse


def test_narrative_names_top_contributor_to_each_metric_change(spark):
    monday = date(2026, 3, 30)
    tuesday = date(2026, 3, 31)
    breakdown_rows = [
        ("revenue_by_region", "North", "Toys", monday, 100.0),
        ("revenue_by_region", "North", "Books", monday, 100.0),
        ("revenue_by_region", "North", "Toys", tuesday, 250.0),
        ("revenue_by_region", "North", None, tuesday, 50.0),
        ("run_seconds_by_entity", "orders", "nightly", monday, 40.0),
    ]
    df = create_literal_df(
        spark,
        breakdown_rows,
        "metric string, dimension string, part string, day date, value double",
    )
    narratives = build_narratives(df, as_of=date(2026, 4, 1)).collect()
    assert {
        (row.insight_date, row.target_persona): (row.narrative, row.confidence_score)
        for row in narratives
    } == {
        (tuesday, "CCO"): (
            "Revenue in the region North rose by 50.0%, from 200.00 to 300.00, led by the category Toys (+150.00).",
            0.75,
        ),
        (tuesday, "CTO"): (
            "Load time in seconds for orders fell by 100.0%, from 40.00 to 0.00, led by the job nightly (-40.00).",
            1.0,
        ),
    }


def test_each_insight_is_recorded_once_with_supporting_metrics(spark, awkward, lasting):
    folder = lasting(awkward)
    for job in (
        nightly_metric_movers,
        nightly_metric_movers,
        nightly_insight_narrative,
    ):
        job(spark, folder)
    insights = collect_rows(Warehouse.open(spark, folder).read("ai_insights"))
    assert len({insight["insight_id"] for insight in insights}) == len(insights)

    def get_supporting_metrics(insight_type: str) -> list[dict]:
        return [
            mover | {"insight_date": insight["insight_date"]}
            for insight in insights
            if insight["insight_type"] == insight_type
            for mover in json.loads(insight["supporting_metrics"])
        ]

    movers = run_sql_definition("nightly_metric_movers", awkward)
    assert_rows_equal(get_supporting_metrics("metric_movers"), movers)
    narrative_keys = {
        (row["insight_date"], row["metric"], row["dimension"])
        for row in get_supporting_metrics("narrative")
    }
    top_movers = [
        mover for mover in movers if mover["mover_rank"] <= 3 and mover["change_pct"]
    ]
    assert {
        (mover["insight_date"], mover["metric"], mover["dimension"])
        for mover in top_movers
    } <= narrative_keys


def test_summaries_use_model_when_prompt_exists(spark, awkward, lasting):
    folder = lasting(awkward)
    assert {
        row.summary_source
        for row in customer_narrative_generation(spark, folder).collect()
    } == {"template"}

    # Stub the language model with a function that uppercases each prompt.
    summaries_df = customer_narrative_generation(
        spark, folder, model=lambda prompts: [p.upper() for p in prompts]
    )
    prompts = {
        row["customer_id"]: row["prompt"]
        for row in run_sql_definition("customer_narrative_prompts", awkward)
    }
    for row in summaries_df.collect():
        if prompt := prompts.pop(row.customer_id):
            assert (row.summary, row.summary_source) == (prompt.upper(), "model")
        else:
            assert row.summary.endswith(
                f"no known loyalty tier. {SEGMENT_ADVICE[row.rfm_segment]}"
            )
    assert not prompts
    mart_df = Warehouse.open(spark, folder).read("mart_customer_segments")
    assert_rows_equal(
        mart_df.drop("summary", "summary_source"),
        run_sql_definition("mart_customer_segments", awkward),
    )
