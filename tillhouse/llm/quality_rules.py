"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import WORD_PATTERN, let, words

REPEAT_WINDOW_WORDS = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "a",
    "is",
    "that",
    "for",
    "it",
    "on",
    "was",
    "as",
    "be",
    "with",
    "have",
    "der",
    "die",
    "und",
    "den",
    "von",
    "zu",
    "das",
    "mit",
    "sich",
    "ist",
    "nicht",
    "de",
    "la",
    "le",
    "et",
    "les",
    "des",
    "en",
    "un",
    "du",
    "une",
    "est",
    "que",
    "el",
    "y",
    "los",
    "del",
    "se",
    "las",
    "por",
    "con",
)


class QualityRule(NamedTuple):
    """A range check: ``count``, divided by ``per`` if set, must be between ``least`` and ``most`` inclusive."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Based on Rae et al., "Scaling Language Models" (2021), relaxed to allow long compound words.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("too_long", "n_words", most=100_000),
    QualityRule("word_length", "word_chars", "n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("words_without_letters", "n_letterless_words", "n_words", most=0.2),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, :func:`text_counts`, ``failed_rules`` in rule order, and ``kept``.

    The plan is a scan and a projection, with no shuffle or Python UDF. Thresholds are inclusive, and a ratio
    with a zero denominator passes. Null text is treated as empty: its counts are zero, so it fails as too short.
    Runtime is O(n log n) in the word count for any text length. Duplicate rows and null ids are evaluated like
    any other row, other columns are ignored, and empty input produces empty output.
    """
    counts = text_counts(F.col(text_column), stop_words)
    violations = [F.when(_violates_rule(rule), F.lit(rule.name)) for rule in rules]
    # Emitting the counts from a generator computes them only once, regardless of downstream filters or projections.
    return (
        documents.select(id_column, F.inline(F.array(counts)))
        .withColumn(
            "failed_rules", F.array_compact(F.array(*violations).cast("array<string>"))
        )
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def _violates_rule(rule: QualityRule) -> Column:
    value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the text statistics that rules can reference.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points. Lines are split
    on line feeds, ignoring blank lines; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts the words covered by a trigram that occurs more than once in the text.
    """
    text = F.coalesce(text, F.lit(""))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(tokenized: Column) -> Column:
        tokens = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(*_case_variants(stop_words)))
            ),
            "n_letterless_words": F.size(F.filter(tokens, _lacks_letters)),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words(text).alias("words"), lines.alias("lines")), build_counts)


def _case_variants(stop_words: Sequence[str]) -> list[str]:
    return [variant for word in stop_words for variant in (word, word.capitalize())]


def _lacks_letters(word: Column) -> Column:
    # Fast path: most words start with a lowercase letter, and a range comparison is cheaper than a regex.
    return ~word.between("a", "z") & ~word.rlike(r"\p{L}")


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the token positions covered by duplicate n-grams.

    Sorting makes duplicates adjacent. All n-grams are first sorted as packed longs (hash in the high 32 bits,
    position in the low 32), and only the few with a duplicate hash are then sorted by their text.
    """
    offsets = range(REPEAT_WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in offsets]

    def pack_sort_key(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    last_start = F.size(tokens) - REPEAT_WINDOW_WORDS
    candidates = _keep_duplicates(
        F.transform(F.sequence(F.lit(0), last_start), pack_sort_key),
        lambda key: F.shiftright(key, 32),
    )
    duplicates = _keep_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )
    covered = F.flatten(
        F.transform(
            duplicates["start"],
            lambda start: F.array(*(start + offset for offset in offsets)),
        )
    )
    return F.when(last_start > 0, F.size(F.array_distinct(covered))).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. The items' natural sort order must start with that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
