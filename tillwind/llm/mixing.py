"""Mix data sources to target weights using capped water-filling.

The budget is allocated to sources by weight. A source whose allocation exceeds the epoch limit is
clamped to it, and the excess is redistributed until every target is feasible. Each source is then
repeated for as many full epochs as its target allows, and a seeded sample covers the remainder.

Sources stay in a DataFrame, so there can be any number of them, and texts are never sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    nvl,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwind.llm.staging import materialize, merge_struct_fields
from tillwind.operators.ordering import number_rows, with_running_totals
from tillwind.operators.skew import join_lookup

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default`` for any source not in ``weights``."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Cycle the weights in ``pattern`` over the sources in code point order, nulls last."""
    pattern_index = ((col("position") - 1) % len(pattern)).cast("int")
    weight = array(*(lit(float(weight)) for weight in pattern))[pattern_index]
    order = [asc_nulls_last("source")]
    return (
        lambda sources: number_rows(sources, order)
        .withColumn("weight", weight)
        .drop("position")
    )


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (word count, 0 for null text) and ``draw`` (a seeded hash for sampling)."""
    size = nvl(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("bigint")
    return docs.withColumns(
        {"size": size, "draw": xxhash64(lit(seed), "doc_id", "text")}
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's allocation of ``budget`` times the total ``source_size``.

    A source without a positive ``weight`` gets a target of 0. If all others reach ``max_epochs``,
    the remaining budget is left unallocated. Each iteration runs one aggregation and clamps at
    least one source.
    """
    weight = when(col("weight") > 0, col("weight")).otherwise(0.0)
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = (weight > 0) & (cap <= weight * level)
        total, allocated, unclamped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if (
            not unclamped_weight
            or (next_level := (budget * total - (allocated or 0)) / unclamped_weight)
            <= level
        ):
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def plan_mix(
    sized_docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Return ``source, source_size, weight, target, epochs, cutoff`` for ``sized_docs``.

    Each document of a source is included ``epochs`` times, plus once more if its ``draw`` is at
    most ``cutoff``. The cutoff brings the sampled word count as close to the target as possible:
    within half a document. Null is treated as a regular source, and rows with the same id and
    text are sampled together.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    draws = materialize(
        sized_docs.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    running_totals = with_running_totals(
        draws, ["source", "draw"], {"end": col("size")}
    )
    sources = running_totals.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min(col("end") - col("size")).alias("begin"),
    )
    epochs = nvl(floor(try_divide("target", "source_size")), lit(0))
    weighted = materialize(weighting(sources))
    targets = water_fill(weighted, budget, max_epochs).withColumn("epochs", epochs)

    remainder = col("target") - col("epochs") * col("source_size")
    is_sampled = (col("end") - col("begin") - col("size") / 2) < remainder
    return materialize(
        join_lookup(
            _with_join_key(running_totals),
            _with_join_key(targets).drop("source"),
            ["key"],
            "inner",
        )
        .groupBy("source", "source_size", "weight", "target", "epochs")
        .agg(F.max(when(is_sampled, col("draw"))).alias("cutoff"))
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    return df.withColumn("key", _null_safe_join_key("source"))


def _null_safe_join_key(source_col: str) -> Column:
    """Build a join key that lets null sources match each other."""
    return nvl(concat(lit("="), col(source_col).cast("string")), lit(""))


def with_copy_counts(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's ``source_size``, ``target`` and number of ``copies`` in the mix.

    Documents whose source is missing from the plan get zero copies.
    """
    keyed = sized_docs.select(
        struct("*").alias("row"), _null_safe_join_key("source").alias("key")
    )
    joined = join_lookup(keyed, _with_join_key(plan), ["key"])
    extra_copy = nvl(col("row.draw") <= col("cutoff"), lit(False)).cast("int")
    new_columns = {
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": nvl("epochs", lit(0)) + extra_copy,
    }
    return joined.select(*merge_struct_fields("row", sized_docs.columns, new_columns))


def mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Deterministically resample ``docs`` to the target mix.

    Documents are never split and appear at most ``max_epochs`` times, rounded up. A text that is
    null or has no words has size 0 and is repeated like adjacent rows in ``draw`` order; a source
    with only such texts is dropped. Empty input produces an empty result.
    """
    packed = docs.select(struct("*").alias("document"), "doc_id", "text", "source")
    sized_docs = measure(packed, seed).drop("doc_id", "text")
    plan = plan_mix(sized_docs, weighting, budget, max_epochs)
    with_copies = with_copy_counts(sized_docs.drop("size"), plan)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copies.select("document", repeats).select("document.*")
