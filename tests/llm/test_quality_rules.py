import random
import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows, without
from tillhouse.llm.quality_rules import QualityRule, apply_rules
from tillhouse.llm.queries import quality_rule_verdicts


def expected_text_counts(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 2 * len(repeated_indices) > len(words),
    }


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "é#",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "<|>",
    ]
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "x\n \n \nx\nx\r\n"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(80)]
    # Long enough to cause 32-bit hash collisions between distinct trigrams.
    texts.append(" ".join(map(str, range(200_000))))
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[9])]

    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    actual = collect_rows(quality_rule_verdicts(spark, corpus_dir))
    assert_rows_equal(
        without(actual, "kept", "failed_rules"),
        [expected_text_counts(*row) for row in rows],
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_each_rule_flags_its_violation(spark):
    lines = [f"the {generate_text(9, seed)}" for seed in range(10)]
    clean_text = "\n".join(lines)
    texts_by_rule = {
        None: clean_text,
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines * 2),
        "word_length": " ".join(
            word if word == "the" else word * 3 for word in clean_text.split()
        ),
        "symbols": clean_text.replace("the ", "the ##"),
        "words_without_letters": clean_text
        + "".join(f" {number}" for number in range(1000, 1030)),
        "stop_words": generate_text(100, 0),
        "repeated_lines": clean_text + "\nmenu" * 8,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    actual = collect_rows(
        apply_rules(documents(spark, enumerate(texts_by_rule.values()))).orderBy(
            "doc_id"
        )
    )
    assert [row["failed_rules"] for row in actual] == [
        [name] if name else [] for name in texts_by_rule
    ]
    assert [row["kept"] for row in actual] == [name is None for name in texts_by_rule]


def test_thresholds_are_inclusive(spark):
    rules = [QualityRule("odd", "n_symbols", "n_words", least=0.5, most=0.5)]
    actual_df = apply_rules(
        documents(spark, enumerate(["a #", "a", "#", None])), rules
    ).orderBy("doc_id")
    assert [row["kept"] for row in collect_rows(actual_df)] == [
        True,
        False,
        False,
        True,
    ]


def test_plan_splits_text_once_without_shuffles_or_python_udfs(spark, sample):
    plan = get_physical_plan(
        apply_rules(spark.read.parquet(f"{sample}/documents.parquet")).where("kept")
    )
    assert not re.search("Exchange|Python", plan)
    assert plan.count("split(") == 1


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(apply_rules(documents(spark, [])))
