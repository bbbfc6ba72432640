import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows
from tillhouse.llm.mixing import apply_mix, measure_documents, plan_mix
from tillhouse.llm.queries import source_mix


def expected_source_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[n] for n in names if n not in capped
        )
        shares = {name: scale * weights[name] for name in names if name not in capped}
        newly_capped = {
            name: 2.0 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_every_source_is_within_half_a_document_of_its_target(
    spark, tmp_path, many_partitions
):
    rng = random.Random(1)
    sources = rng.choices(
        ["Z", "a", "b", "c", "é", "😀", None], [1, 30, 8, 14, 4, 9, 5], k=400
    )
    rows = [
        (doc_id, generate_text(rng.randint(1, 60), doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (400, None, "a"),
        (401, " ", "wordless"),
        (None, "no id", "b"),
        rows[0],
        (402, generate_text(3000, 0), "c"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    actual = collect_rows(source_mix(spark, corpus_dir))

    assert Counter((r["doc_id"], r["size"]) for r in actual) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    sizes = {
        name: sum(len(split_words(row[1])) for row in rows if row[2] == name)
        for name in {row[2] for row in rows}
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows = [row for row in actual if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert max(row["copies"] for row in source_rows) <= min(
            2, min(row["copies"] for row in source_rows) + 1
        )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    metrics_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0L AS fingerprint",
        "'a' AS source",
        "1L AS size",
        "array(4.0, 1.0, NULL)[id % 3] AS quality",
    )
    plan = collect_rows(plan_mix(metrics_df, {"a": 1}, budget_ratio=0.1))
    sample_counts = Counter(row["doc_id"] % 3 for row in plan if row["copies"])
    assert (
        sample_counts.total() == 300
        and not sample_counts[2]
        and 2.5 < sample_counts[0] / sample_counts[1] < 5.5
    )
    assert_rows_equal(
        plan_mix(metrics_df.repartition(5), {"a": 1}, budget_ratio=0.1), plan
    )


def test_upsampling_replicates_full_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", None),
        (None, "d", "x"),
        (2, "e f g", "unweighted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(
        measure_documents(docs), {"x": 1, None: 1}, budget_ratio=9, max_epochs=3
    )
    assert_rows_equal(
        apply_mix(docs, plan),
        [row for row in collect_rows(docs) if row["doc_id"] != 2] * 3,
    )


@pytest.mark.parametrize(
    ("budget_ratio", "copies"), [(0.3, {1: 90}), (1.6, {1: 120, 2: 180})]
)
def test_budget_is_met_exactly_when_cutoff_falls_within_duplicates(
    spark, many_partitions, budget_ratio, copies
):
    docs = spark.range(300).selectExpr(
        "bigint(NULL) AS doc_id", "'a b' AS text", "'x' AS source", "id AS position"
    )
    mixed = collect_rows(
        apply_mix(
            docs,
            plan_mix(measure_documents(docs), {"x": 1}, budget_ratio, max_epochs=2),
        )
    )
    assert Counter(Counter(row["position"] for row in mixed).values()) == copies


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not collect_rows(
        apply_mix(docs, plan_mix(measure_documents(docs), (5, 2, 1)))
    )
