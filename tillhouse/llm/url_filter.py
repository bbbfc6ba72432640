"""Allow and block rules for URLs, matched by an equi-join on hashed host and path expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import let, store
from tillhouse.operators.joins import lookup_join
from tillhouse.session import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to the longer host, then to a block rule.
    Unmatched URLs get a null rule and the ``default`` verdict.

    Each distinct URL is expanded into candidate host suffixes and path prefixes, which are joined to the rules
    on the first ``prefix_bytes`` of their SHA-256 and verified against the full digest. Cost therefore scales with
    the rules' distinct host depths and path lengths, not the rule count. Rules are broadcast only if small enough.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. If the URL
    is null or has no ``://``, both are empty and no rule matches. URLs may have any length. Duplicate pages and
    null ids get no special handling, other columns are ignored, and empty input gives an empty result. A rule
    without a host or a verdict is ignored, and one without a path matches every path.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    parsed = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    hashed_rules = store(_hash_rules(rules))
    host_depths, path_lengths = hashed_rules.select(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    candidates = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), host_depths)))
        .withColumn("start", F.explode(_path_prefixes(F.col("path"), path_lengths)))
        .select("host", "path", _digest("suffix", "start").alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )
    rules_by_prefix = hashed_rules.select(
        F.substring("rule_digest", 1, prefix_bytes).alias("prefix"),
        "rule_digest",
        "standing",
    )
    best_matches = (
        candidates.join(broadcast_if_small(rules_by_prefix), "prefix")
        .groupBy("host", "path")
        .agg(
            F.max(
                F.when(F.col("digest") == F.col("rule_digest"), F.col("standing"))
            ).alias("winner")
        )
    )
    return lookup_join(parsed, best_matches, ["host", "path"]).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's digest, host depth, path length and ``standing``, a struct that sorts by precedence."""
    rule = F.concat("host", "path")
    return (
        rules.where("host != '' AND verdict IS NOT NULL")
        .select(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .select(
            _digest("host", "path").alias("rule_digest"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
            F.struct(
                F.length(rule).alias("length"),
                F.length("host").alias("host_length"),
                (F.col("verdict") == BLOCK).alias("blocks"),
                rule.alias("rule"),
                "verdict",
            ).alias("standing"),
        )
    )


def _host_suffixes(host: Column, depths: Sequence[int]) -> Column:
    def build_suffixes(labels: Column) -> Column:
        valid_depths = _sizes_up_to(depths, F.size(labels))
        return F.transform(
            valid_depths,
            lambda depth: F.array_join(F.slice(labels, -depth, depth), "."),
        )

    return let(F.split(host, r"\."), build_suffixes)


def _path_prefixes(path: Column, lengths: Sequence[int]) -> Column:
    return F.transform(
        _sizes_up_to(lengths, F.length(path)), lambda length: F.left(path, length)
    )


def _sizes_up_to(sizes: Sequence[int], max_size: Column) -> Column:
    return F.filter(
        F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
    )


def _digest(host: str, path: str) -> Column:
    # Hosts never contain a question mark, so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat_ws("?", host, path), 256))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
