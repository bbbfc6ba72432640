"""Mixing sources to target weights by weighted sampling without replacement, in built-in functions only.

The method is that of Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import let, store, words
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import with_row_number, with_running_total
from tillhouse.session import broadcast_if_small

MIN_QUALITY = 1e-6
_DOCUMENT_KEY = ("doc_id", "fingerprint")

Weights = Mapping[str | None, float] | Sequence[float]


def measure_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """What :func:`plan_mix` needs of each document, from its text alone.

    ``size`` is the number of words, and ``quality`` the share of them that are distinct, which is low for
    menus and stuffed keywords. A null text has no words. Other columns are ignored.
    """

    def measured(tokens: Column) -> Column:
        variety = F.try_divide(F.size(F.array_distinct(tokens)), F.size(tokens))
        return F.struct(
            F.size(tokens).cast("long").alias("size"), variety.alias("quality")
        )

    return documents.select(
        F.col(id_column).alias("doc_id"),
        _fingerprint(text_column, source_column).alias("fingerprint"),
        F.col(source_column).alias("source"),
        F.inline(F.array(let(words(F.col(text_column)), measured))),
    )


def plan_mix(
    measured: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document. Adds ``source_size``, ``target``, ``copies`` and ``taken``.

    ``measured`` has the columns of :func:`measure_documents`; sizes may as well be tokens, and qualities a
    classifier's scores. The budget is ``budget_ratio`` times all sizes, shared as :func:`source_targets` says.

    A source is first taken whole, as often as that fits its target. For the remainder, each document draws an
    exponential key with its quality as the rate, and the smallest keys are taken until their sizes come closest
    to it. A source thus misses its target by at most half of one document. The sizes are summed along a
    parallel range sort, so no source has to fit one task.

    Keys are hashes of ``seed``, id and fingerprint, so reruns agree however the rows are partitioned. Null is a
    source like any other. A null size is zero, and a null or non-positive quality is ``LEAST_QUALITY``. Null ids
    take part. Repeated rows count separately and stand side by side in the order. No rows give no rows.
    """
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "fingerprint"), 12) + 0.5
    ) / 2**52
    keyed = store(
        measured.select(
            "doc_id",
            "fingerprint",
            "source",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            (-F.log(uniform) / quality).alias("key"),
            F.monotonically_increasing_id().alias("address"),
        )
    )
    sources = store(keyed.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = compute_source_targets(sources, weights, budget_ratio, max_epochs)
    targets = with_running_total(targets, "source_end", "source_size", ["source"])
    # A range sort keeps equal keys in one task; the address lets it split a crowd of repeated rows.
    ordered = with_running_total(
        keyed, "end", "size", ["source", "key", *_DOCUMENT_KEY, "address"]
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    middle = F.expr("end - (source_end - source_size) - size / 2")
    is_drawn = middle < F.col("target") - epochs * F.col("source_size")
    return (
        join_null_safe(ordered, broadcast_if_small(targets), ["source"], "inner")
        .withColumn("copies", (epochs + is_drawn.cast("int")).cast("int"))
        .selectExpr(
            "doc_id",
            "fingerprint",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Add the ``target`` to a table of ``source`` and ``source_size``.

    ``weights`` maps sources to weights, where a missing source weighs nothing; or it is a sequence that repeats
    along the sources in code point order, null last. Targets follow the weights but stop at ``max_epochs`` times
    their source's size, and the excess is shared again by weight until none is above.

    Sources fill up in the order of limit over weight. Suppose that those before some source are full and the
    others share what is left: the true size per unit of weight is the largest that any such guess gives.
    """
    limited = store(
        _with_weights(sources, weights).withColumn(
            "most", F.col("source_size") * max_epochs
        )
    )
    all_sizes, all_weights = limited.select(
        F.sum("source_size"), F.sum("weight")
    ).first()

    order = [F.try_divide("most", "weight"), "source"]
    filling = with_running_total(
        limited.where("weight > 0"), "most_so_far", "most", order
    )
    filling = with_running_total(filling, "weight_so_far", "weight", order)
    budget_left = F.lit(budget_ratio * (all_sizes or 0)) - F.expr("most_so_far - most")
    weight_left = F.greatest(
        F.lit(all_weights) - F.expr("weight_so_far - weight"), "weight"
    )
    level = filling.select(F.max(budget_left / weight_left)).first()[0] or 0.0
    return limited.select(
        "source",
        "source_size",
        F.least(F.col("weight") * level, "most").alias("target"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        named = [
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        ]
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = with_row_number(sources, "rank", [F.asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", F.lit(values)[((F.col("rank") - 1) % len(values)).cast("int")]
    ).drop("rank")


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: each document, with all its columns, as many times as ``plan`` takes it.

    The plan cannot tell apart rows that agree in id, text and source. Where a budget ends among such rows, a hash of
    their other columns decides which get the further copy, so the mix always holds exactly what was planned.
    """
    wanted = plan.groupBy(*_DOCUMENT_KEY).agg(
        F.min("copies").alias("copies"),
        F.expr("sum(copies) - count(*) * min(copies)").alias("further"),
    )
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        _fingerprint(text_column, source_column).alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    taken = join_null_safe(rows, wanted.where("copies > 0"), _DOCUMENT_KEY, "inner")
    mixed = taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row")
    divided = broadcast_if_small(wanted.where("further > 0"))
    if divided.count():
        mixed = mixed.union(
            _select_extra_copies(join_null_safe(rows, divided, _DOCUMENT_KEY, "inner"))
        )
    return mixed.select("row.*")


def _select_extra_copies(rows: DataFrame) -> DataFrame:
    """The first ``further`` rows of each identity, ranked by a parallel sort because it may have any number."""
    addressed = store(rows.withColumn("address", F.monotonically_increasing_id()))
    numbered = with_row_number(
        addressed,
        "position",
        [*_DOCUMENT_KEY, F.xxhash64(F.col("row").cast("string")), "address"],
    )
    starts = numbered.groupBy(*_DOCUMENT_KEY).agg(F.min("position").alias("start"))
    ranked = join_null_safe(
        numbered, broadcast_if_small(starts), _DOCUMENT_KEY, "inner"
    )
    return ranked.where("position - start < further").select("row")


def _fingerprint(text_column: str, source_column: str) -> Column:
    """Tells apart rows that share an id, or have none."""
    return F.xxhash64(text_column, F.isnull(text_column), source_column)
