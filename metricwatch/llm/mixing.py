"""Mix sources to target weights by entropy balancing.

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Sampling rates are rounded by the order sampling of
Rosén, "On Sampling with Probability Proportional to Size" (1997).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.rows import Store, stored_steps, unique_column_name
from metricwatch.operators.lookup import lookup_join
from metricwatch.operators.running import with_row_number, running_aggregate
from metricwatch.sources.scratch import materialize

_MAX_NEWTON_STEPS = 200

# A tilt that drives any document's sampling rate to 0 or, when negated, to the maximum number of copies.
_SATURATION_TILT = -1000.0


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.nvl(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select(F.col(source_col).alias("source"))
        .distinct()
        .withColumn("key", _source_key("source"))
    )
    weights = F.lit([float(weight) for weight in cycle])
    index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return with_row_number(materialize(sources), [], ["key"]).select(
        "source", F.get(weights, index).alias("weight")
    )


def assign_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each document a copy count so that sources contribute tokens in proportion to their weights.

    A budget of ``scale`` times the total token count is split by the ``weight`` of each ``source`` in ``weights``.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed. The sampling
    rates are those closest to 1 in relative entropy that meet the targets: ``min(max_copies, exp(tilt * size))``,
    with one tilt per source. Rates therefore deviate further from 1 for long documents than for short ones. They are
    then randomly rounded so that each source is within half a document of its target. The random draws depend only
    on id, size and ``seed``, so reruns are deterministic. Only totals are collected to the driver, regardless of
    the number of sources.

    Adds ``size``, ``source_size``, ``target``, ``rate`` and ``copies``, replacing columns of the same name.
    Null is treated as a separate source. A source without a positive weight gets no copies, and multiple weights
    for one source are summed. A null or negative size is treated as 0 and the document gets no copies. Rows with
    the same id, source and size are all counted, and are rounded together.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError("scale cannot be negative, and max_copies must be at least 1")
    size = F.greatest(size.cast("long"), F.lit(0))
    key_col, size_col, draw_col, plan_col = (
        unique_column_name(docs, name) for name in ("_source", "_size", "_lot", "_plan")
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, size_col), 12) + 0.5
    ) / 2.0**52
    docs = docs.withColumns(
        {key_col: _source_key(source_col), size_col: size}
    ).withColumn(draw_col, draw)

    with stored_steps(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(key_col, size_col, draw_col).toDF("key", "size", "lot")
        )
        histogram = store(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
        )
        targets = _compute_token_targets(histogram, weights, scale, max_copies, store)
        tilts = _solve_tilts(histogram, targets, max_copies, store)
        plans = materialize(
            _with_cutoffs(doc_sizes, tilts, max_copies, store).select(
                "key", F.struct("*").alias("plan")
            )
        )
        docs = lookup_join(
            docs,
            plans.toDF(key_col, plan_col),
            [key_col],
            spread_by=[draw_col],
            count=doc_sizes.count,
        )

    rate = _sampling_rate(F.col(plan_col)["tilt"], F.col(size_col), max_copies)
    rounds_up = F.nvl(
        _rounding_priority(rate, F.col(draw_col)) <= F.col(plan_col)["cutoff"],
        F.lit(False),
    )
    output_cols = {
        "size": F.col(size_col),
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
    }
    output_cols |= {
        "rate": rate,
        "copies": (F.floor(rate) + rounds_up.cast("int")).cast("int"),
    }
    return docs.withColumns(output_cols).drop(key_col, size_col, draw_col, plan_col)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    **options
) -> DataFrame:
    """Replicate each document by its copy count from ``assign_copies``, adding a one-based ``copy_no``."""
    packed = docs.select(F.struct("*"), id_col, source_col, size).toDF(
        "row", "doc_id", "source", "size"
    )
    with_copy_counts = assign_copies(packed, weights, F.col("size"), **options)
    copy_numbers = F.transform(
        F.array_repeat(F.lit(1), "copies"), lambda base, index: base + index
    )
    copies = with_copy_counts.select("row", F.explode(copy_numbers).alias("copy_no"))
    return copies.withColumn(
        "row", F.col("row").withField("copy_no", F.col("copy_no"))
    ).select("row.*")


def _source_key(source_col: str) -> Column:
    """Build a non-null key that preserves the sort order of the sources, with nulls last."""
    return F.nvl(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1"))


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.when(
        size > 0, F.least(F.exp(tilt * size), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """Return the odds ratio of a document's random draw to its round-up probability, or null for an integer rate."""
    fraction = rate - F.floor(rate)
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _compute_token_targets(
    histogram: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    store: Store,
) -> DataFrame:
    """Compute targets by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    size, weight = F.col("size"), F.col("weight")
    totals = histogram.groupBy("key").agg(
        F.sum("tokens").alias("source_size"),
        F.try_divide(
            F.sum(F.col("tokens") * size.cast("double")), F.sum("tokens")
        ).alias("usual_size"),
    )
    weights = weights.groupBy(_source_key("source").alias("key")).agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    sources = store(
        totals.join(weights, "key", "left").withColumn(
            "weight", F.greatest(weight, F.lit(0.0))
        )
    )

    capacity = F.col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = weight * tokens_per_weight > capacity
        num_capped, remaining_tokens, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(scale)
            - F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = remaining_tokens / remaining_weight
        prev_num_capped = num_capped


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, store: Store
) -> DataFrame:
    """Solve for the tilts of all sources at once using Newton's method on the dual.

    The gradient is a source's expected token count minus its target, and the Hessian is diagonal. Both are
    sums over the size histogram. Falls back to bisection when a step leaves the bracket around the root.
    """
    tilt, target, low, high, residual = map(
        F.col, ("tilt", "target", "low", "high", "gap")
    )
    mean_rate = F.try_divide(target, F.col("source_size"))
    initial_tilt = (
        F.when(target <= 0, _SATURATION_TILT)
        .when(mean_rate >= max_copies, -_SATURATION_TILT)
        .otherwise(F.log(mean_rate) / F.col("usual_size"))
    )
    bracket = (F.log(mean_rate), F.lit(0.0))
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": F.least(*bracket), "high": F.greatest(*bracket)}
    )

    rate = _sampling_rate(tilt, F.col("size"), max_copies)
    is_unconverged = F.abs(residual) > F.greatest(target * 1e-9, F.lit(0.25))
    newton_tilt = tilt - F.try_divide(residual, F.col("curvature"))
    for _ in range(_MAX_NEWTON_STEPS):
        state = state.select("key", "source_size", "target", "tilt", "low", "high")
        state = store(
            lookup_join(histogram, state, ["key"], spread_by=["size"])
            .groupBy(*state.columns)
            .agg(
                (F.sum(F.col("tokens") * rate) - target).alias("gap"),
                F.sum(
                    F.when(rate < max_copies, F.col("tokens") * rate * F.col("size"))
                ).alias("curvature"),
            )
        )
        if not state.filter(is_unconverged).count():
            return state.select("key", "source_size", "target", "tilt")
        state = state.withColumns(
            {
                "low": F.when(residual < 0, tilt).otherwise(low),
                "high": F.when(residual > 0, tilt).otherwise(high),
            }
        )
        next_tilt = F.when(
            (newton_tilt > low) & (newton_tilt < high), newton_tilt
        ).otherwise((low + high) / 2)
        state = state.withColumn(
            "tilt", F.when(is_unconverged, next_tilt).otherwise(tilt)
        )
    raise ArithmeticError("the rates did not converge")


def _with_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int, store: Store
) -> DataFrame:
    """Add each source's priority cutoff for rounding up, chosen to offset the tokens lost by rounding down."""
    rate = _sampling_rate(F.col("tilt"), F.col("size"), max_copies)
    size = F.col("size")
    priority_totals = store(
        lookup_join(doc_sizes, tilts, ["key"], spread_by=["lot"])
        .groupBy(
            "key", "target", _rounding_priority(rate, F.col("lot")).alias("priority")
        )
        .agg(F.sum(size).alias("size"), F.sum(F.floor(rate) * size).alias("certain"))
    )
    deficits = store(
        priority_totals.groupBy("key").agg(
            (F.max("target") - F.sum("certain")).alias("missing")
        )
    )
    candidates = priority_totals.filter(F.col("priority").isNotNull()).select(
        "key", "priority", "size", size.alias("so_far")
    )
    candidates = running_aggregate(
        lookup_join(candidates, deficits, ["key"], spread_by=["priority"]),
        ["key"],
        ["priority"],
        "so_far",
    )
    rounded_up = candidates.filter(F.col("so_far") - size / 2 <= F.col("missing"))
    return tilts.join(
        rounded_up.groupBy("key").agg(F.max("priority").alias("cutoff")), "key", "left"
    )
