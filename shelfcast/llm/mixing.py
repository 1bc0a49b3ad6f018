"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is a multiple of its size. The integer part of that multiple is the number of
guaranteed copies of each document. The remainder is sampled without replacement: each document gets
an inclusion probability proportional to its priority, and is ranked by the odds of a uniform draw
divided by its inclusion odds. The lowest ranks are selected. The sample size is fixed in the same
unit as the targets, such as words, so a source misses its target by at most half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.llm.rows import spare_name, stored
from shelfcast.operators.frames import lookup
from shelfcast.operators.ranking import with_running_totals

# The mix is BUDGET times the total corpus size, with at most MAX_COPIES copies of any document.
BUDGET = 1.5
MAX_COPIES = 2


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    cycle_index = F.pmod(F.col("rank") - 1, F.lit(len(cycle))).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _positive_or_zero(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise zero."""
    value = value.cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by splitting the budget by weight and redistributing any excess over a source's limit.

    Uses water-filling: sources saturate in order of limit per unit weight. Assuming all sources before a
    given one are saturated yields an allocation per unit weight for the rest; the largest is the solution.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    limit = F.col("source_size") * max_copies
    weight = F.col("weight")
    cumulative = with_running_totals(
        sources.filter(weight > 0),
        [limit / weight, F.col("source")],
        {"limits": limit, "weights": weight},
    )
    remaining_budget = budget * (total_size or 0) - (F.col("limits") - limit)
    remaining_weight = weight + F.greatest(
        (total_weight or 0.0) - F.col("weights"), F.lit(0.0)
    )
    target_per_weight = cumulative.agg(
        F.max(remaining_budget / remaining_weight)
    ).first()[0]
    return sources.withColumn(
        "target", F.least(limit, weight * (target_per_weight or 0.0))
    )


def _pareto_rank(unit: Column, quota: Column) -> Column:
    """Return a document's Pareto rank: 0 if it is always sampled, null if it can never be sampled."""
    inclusion_prob = F.least(
        F.zeroifnull(F.try_divide(quota.rest * unit.priority, quota.mass)), F.lit(1.0)
    )
    return F.try_divide(
        unit.draw * (1 - inclusion_prob), (1 - unit.draw) * inclusion_prob
    )


def _compute_quotas(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return a ``quota`` struct per ``source`` with its target, guaranteed copies and rank cutoff."""
    # Sum as decimals so the result is independent of row order and reruns are deterministic.
    weighted_size = F.sum(
        (F.col("unit.size") * F.col("unit.priority")).cast("decimal(38,9)")
    ).cast("double")
    sources = units.groupBy("source").agg(
        F.sum("unit.size").alias("source_size"), weighted_size.alias("mass")
    )
    weights = weights.groupBy("source").agg(
        F.max(_positive_or_zero(F.col("weight"))).alias("weight")
    )
    sources = lookup(sources, weights, "source", match_nulls=True).fillna(0.0, "weight")
    sources = _allocate_targets(stored(sources, "source-sizes"), budget, max_copies)

    base_copies = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    remainder = F.col("target") - base_copies * F.col("source_size")
    quota = F.struct(
        "source_size",
        "target",
        "mass",
        base_copies.alias("whole"),
        remainder.alias("rest"),
    )
    quotas = stored(sources.select("source", quota.alias("quota")), "source-quotas")

    ranked = lookup(units, quotas, "source", match_nulls=True).select(
        "source",
        "quota.rest",
        "unit.size",
        _pareto_rank(F.col("unit"), F.col("quota")).alias("rank"),
    )
    rank_sizes = (
        ranked.dropna(subset="rank")
        .groupBy("source", "rest", "rank")
        .agg(F.sum("size").alias("size"))
    )
    rank_sizes = with_running_totals(
        rank_sizes, [F.col("rank")], {"drawn": F.col("size")}, by=["source"]
    )
    selected = rank_sizes.filter(F.col("drawn") - F.col("size") / 2 <= F.col("rest"))
    cutoffs = lookup(
        quotas,
        selected.groupBy("source").agg(F.max("rank").alias("cut")),
        "source",
        match_nulls=True,
    )
    quota = F.col("quota").withField("last_rank", F.col("cut"))
    return stored(cutoffs.select("source", quota.alias("quota")), "source-cuts")


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    priority: Column | None = None,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    into: str = "mix",
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute each row's number of copies in the mix, adding a struct ``into`` of ``size, source_size, target, copies``.

    ``weights`` has columns ``source, weight``. ``priority`` can be any score, such as a quality score. It
    defaults to the logarithm of the size, which favours full articles over fragments.

    Null is treated as a regular source. A missing or non-positive size, priority or weight counts as 0.
    If a source has several weights, the largest is used. The random draw depends only on the seed, id and
    size, so reruns are deterministic and tied rows, such as duplicates, are sampled together. Documents
    are never split, regardless of length. Empty input returns an empty DataFrame.
    An existing column named ``into`` is replaced; other columns are preserved.

    Running totals over ranks are range-partitioned, so no source is sorted in a single task. The input rows
    are only joined to one row per source, and are not shuffled if that table is small enough to broadcast.
    """
    tmp_source, tmp_size, tmp_unit, tmp_quota = map(
        spare_name, ("source", "size", "unit", "quota")
    )
    sized_docs = docs.withColumn(
        tmp_size, evaluate_once(F.greatest(size.cast("bigint"), F.lit(0)))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, tmp_size), 12) + 0.5
    ) / 2.0**52
    priority = (
        F.log2(F.col(tmp_size) + 2) if priority is None else _positive_or_zero(priority)
    )
    unit = F.struct(
        F.col(tmp_size).alias("size"), priority.alias("priority"), uniform.alias("draw")
    )
    sized_docs = sized_docs.withColumns({tmp_source: F.col(source_col), tmp_unit: unit})

    units = stored(
        sized_docs.select(
            F.col(tmp_source).alias("source"), F.col(tmp_unit).alias("unit")
        ),
        "document-sizes",
    )
    quotas = _compute_quotas(units, weights, budget, max_copies).toDF(
        tmp_source, tmp_quota
    )
    quota = F.col(tmp_quota)
    extra_copy = F.when(
        _pareto_rank(F.col(tmp_unit), quota) <= quota.last_rank, 1
    ).otherwise(0)
    allocation = F.struct(
        F.col(tmp_size).alias("size"),
        quota.source_size.alias("source_size"),
        quota.target.alias("target"),
        (quota.whole + extra_copy).cast("int").alias("copies"),
    )
    allocated = lookup(sized_docs, quotas, tmp_source, match_nulls=True).withColumn(
        into, allocation
    )
    return allocated.drop(tmp_source, tmp_size, tmp_unit, tmp_quota)


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, **options
) -> DataFrame:
    """Return each row, unchanged, once per copy assigned by ``allocate_copies`` with the given options."""
    tmp_mix = spare_name("mix")
    tmp_copy = spare_name("copy")
    allocated = allocate_copies(docs, weights, size, into=tmp_mix, **options)
    return allocated.withColumn(
        tmp_copy, F.explode(F.array_repeat(F.lit(0), F.col(tmp_mix).copies))
    ).drop(tmp_mix, tmp_copy)
