"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

The sampling rates must meet each source's token target and include no document more than
`max_copies` times. The rates that minimize relative entropy to including every document once are

    rate = min(max_copies, exp(tilt * size))

with one `tilt` per source, found by minimizing the convex dual with Newton's method. Each iteration
is one aggregation, and all per-source state stays in tables, so any number of sources is supported.

The rates are then rounded to integer copy counts. Each source's few large documents are rounded
first, carrying their rounding error over to smaller ones. The remaining documents fill the rest of
the target using Pareto order sampling (Rosén, 1997).

The plan has one row per source, so texts are never shuffled as long as it can be broadcast.
"""

from collections.abc import Callable, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playtrail.llm.corpus import read_table
from playtrail.llm.rows import draw, once, pack_rows, record, row_hash, unpack_rows
from playtrail.llm.text import text_or_empty, word_count
from playtrail.operators.grouping import last_per_key
from playtrail.operators.joins import lookup
from playtrail.operators.ordered import RowNumber, with_row_number, scan
from playtrail.session import create_small_dataframe
from playtrail.sources.scratch import alternating_tables, materialize

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 60
_TOLERANCE = 1e-6
_DIGIT_BITS = 9
_PRIORITY_BITS = 4 * _DIGIT_BITS
# A document is large if its size exceeds its source's size divided by this value.
_MAX_LARGE_DOCUMENTS = 512


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def with_weights(sources: DataFrame) -> DataFrame:
        schema = {"source": "string", "weight": "double"}
        weights_df = create_small_dataframe(
            sources.sparkSession, schema, weights.items()
        )
        return lookup(sources, weights_df, ["source"]).fillna({"weight": 0.0})

    return with_weights


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def with_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        ranked = with_row_number(flagged, ["unnamed", "source"], "place")
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit([*map(float, weights)])[index].alias("weight")
        )

    return with_weights


STANDARD_WEIGHTS = cyclic_weights(5, 2, 1)


def plan_mix(
    docs: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    volume: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and `copies` to documents with a `source`.

    A budget of `volume` times the total token count is split across sources by weight. Each target
    is capped at `max_copies` times the source's size, and the excess is redistributed. `size` is
    the token count and defaults to the word count. Each source's sampled total is within 0.1% of
    its size of the target, or else within half a document: either a duplicate, or one that smaller
    documents cannot compensate for. Results are deterministic.

    Null is treated as a regular source. A document with no tokens gets one copy unless its source
    has zero weight. Duplicate rows are separate documents and may get different copy counts.
    """
    planned = _build_mix_plan(docs, weights, volume, max_copies, size, seed)
    output_columns = ("size", "source_size", "target", "rate", "copies")
    return unpack_rows(planned, **{name: col(name) for name in output_columns})


def mix(
    docs: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    volume: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated according to its copy count from `plan_mix`."""
    planned = _build_mix_plan(docs, weights, volume, max_copies, size, seed)
    return unpack_rows(
        planned.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    volume: float,
    max_copies: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "a mix needs a volume of 0 or more and at least one copy per document"
        )
    size = (
        word_count(text_or_empty()) if size is None else zeroifnull(size).cast("bigint")
    )
    source = col("source").cast("string")
    rows = pack_rows(docs, source=source, size=size, key=row_hash(docs))
    rows = rows.withColumn("draw", draw(lit(seed), "row.doc_id", "size"))
    doc_sizes = materialize(rows.select("source", "size", "draw"), "mix-sizes")
    histogram = materialize(
        doc_sizes.groupBy("source", "size").count(), "mix-histogram"
    )

    sources = materialize(weights(_aggregate_source_sizes(histogram)), "mix-sources")
    tilts = _solve_tilts(
        histogram, _with_targets(sources, volume, max_copies), max_copies
    )
    partial_plan = materialize(
        _round_large_documents(doc_sizes, histogram, tilts, max_copies), "mix-large"
    )
    plan = materialize(
        lookup(
            partial_plan,
            _find_priority_cutoffs(doc_sizes, partial_plan, max_copies),
            ["source"],
        ),
        "mix-plan",
    )
    return _with_copies(rows, plan, max_copies)


def _tokens() -> Column:
    return col("size") * col("count")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reruns are identical."""
    return F.sum(values.cast("decimal(38,9)")).cast("double")


def _aggregate_source_sizes(histogram: DataFrame) -> DataFrame:
    size = col("size")
    return histogram.groupBy("source").agg(
        F.sum(_tokens()).alias("source_size"),
        F.min(when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
        try_divide(
            _deterministic_sum(_tokens() * size.cast("double")), F.sum(_tokens())
        ).alias("usual"),
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add `target` by raising the tokens per unit of weight until no more sources hit their cap."""
    weight = col("weight")
    cap = col("source_size") * max_copies
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = (volume * total_tokens - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(isnull("tilt"), 0.0).otherwise(capped_rate)


def _whole_copies(max_copies: int) -> Column:
    # Allow for floating-point error: exp(log(2)) may be slightly less than 2.
    return floor(_sampling_rate(max_copies) + 1e-9).cast("int")


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for the `tilt` that meets each source's target; null if the source is not sampled.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal.
    Falls back to bisection when a Newton step would leave the bracket containing the solution.
    """
    target = col("target")
    source_size = col("source_size")

    def tilt_for_uniform_size(size: str) -> Column:
        empty_source_tilt = when(col("weight") > 0, 0.0)
        tilt = log(target / source_size) / col(size)
        return when(source_size > 0, tilt).otherwise(empty_source_tilt)

    bounds = tilt_for_uniform_size("shortest"), tilt_for_uniform_size("longest")
    is_capped = target >= source_size * max_copies
    source_columns = ["source", "source_size", "target"]
    state = sources.select(
        *source_columns,
        when(is_capped, bounds[0])
        .otherwise(tilt_for_uniform_size("usual"))
        .alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )

    rate = _sampling_rate(max_copies)
    tilt = col("tilt")
    gradient = col("gradient")
    curvature = when(rate < max_copies, rate * _tokens() * col("size"))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "hessian")
    converged = F.abs(gradient) <= greatest(target * _TOLERANCE, lit(0.25))
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise(signum(low) * sqrt(low * high))
    )
    for table in islice(
        alternating_tables(sources.sparkSession, "mix-tilts"), _MAX_NEWTON_STEPS
    ):
        derivatives = (
            lookup(histogram, state, ["source"])
            .groupBy(*source_columns, "tilt", "low", "high")
            .agg(
                (_deterministic_sum(rate * _tokens()) - target).alias("gradient"),
                _deterministic_sum(curvature).alias("hessian"),
            )
        )
        updates = {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
        state = table.fill(derivatives.withColumns(updates))
        if state.filter(~col("settled")).isEmpty():
            return state.select(*source_columns, "tilt")
    raise ArithmeticError(
        f"the rates did not settle in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _fractional_rate(max_copies: int) -> Column:
    """Return the fractional part of a document's rate, or null if it cannot get an extra copy."""
    base_copies = _whole_copies(max_copies)
    fraction = greatest(_sampling_rate(max_copies) - base_copies, lit(1e-12))
    return when((base_copies < max_copies) & (col("size") > 0), fraction)


def _is_large() -> Column:
    return col("size") * _MAX_LARGE_DOCUMENTS > col("source_size")


def _is_large_in_draws(draws_column: str) -> Column:
    return _is_large() & array_contains(draws_column, col("draw"))


def _round_large_documents(
    doc_sizes: DataFrame, histogram: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Round the rates of each source's large documents, in descending order of size.

    Duplicate rows are left to order sampling. Adds three columns to `tilts`: `decided` (the draws
    of the rounded documents), `raised` (the draws of those rounded up) and `wanted` (the token
    budget remaining for all other documents).
    """
    fraction = _fractional_rate(max_copies)
    totals = (
        lookup(histogram, tilts, ["source"])
        .groupBy(*tilts.columns)
        .agg(
            (col("target") - F.sum(_whole_copies(max_copies) * _tokens())).alias(
                "wanted"
            ),
            F.sum(when(fraction.isNotNull(), _tokens())).alias("room"),
        )
    )
    large_docs = (
        lookup(doc_sizes, tilts, ["source"])
        .filter(_is_large() & fraction.isNotNull())
        .groupBy(
            "source",
            struct("size", "draw", fraction.alias("fraction")).alias("document"),
        )
        .count()
        .filter(col("count") == 1)
        .groupBy("source")
        .agg(sort_array(collect_list("document"), asc=False).alias("documents"))
    )
    documents = coalesce("documents", array())
    no_draws = array().cast("array<double>")
    initial = record(
        wanted=col("wanted"), room=col("room"), owed=lit(0.0), raised=no_draws
    )
    final_state = once(aggregate(documents, initial, _round_next_document))
    rounded = lookup(totals, large_docs, ["source"]).withColumn("outcome", final_state)
    remaining_budget = greatest("outcome.wanted", lit(0.0)).alias("wanted")
    rounded_draws = documents["draw"].alias("decided")
    return rounded.select(
        *tilts.columns, remaining_budget, rounded_draws, "outcome.raised"
    )


def _round_next_document(state: Column, document: Column) -> Column:
    """Round one rate in the direction with less unavoidable target error, or randomly on a tie.

    In `state`, `room` is the token count that one extra copy of every remaining document would
    add. `owed` is the accumulated rounding error: expected tokens minus allocated tokens.
    """
    size, budget = document["size"], state["wanted"]
    capacity = state["room"] - size
    carry = state["owed"] + document["fraction"] * size
    excess, shortfall = (
        greatest(gap, lit(0.0)) for gap in (size - budget, budget - capacity)
    )
    random_round_up = document["draw"] * size < carry
    round_up = when(excess == shortfall, random_round_up).otherwise(excess < shortfall)
    added = when(round_up, size).otherwise(0)
    draws = array_compact(
        array_append(state["raised"], when(round_up, document["draw"]))
    )
    return record(
        wanted=budget - added, room=capacity, owed=carry - added, raised=draws
    )


def _sampling_priority(max_copies: int) -> Column:
    """Return the Pareto priority for an extra copy, or null if the document is not eligible.

    Lower values are selected first, and a larger fractional rate makes a low value more likely.
    """
    fraction = _fractional_rate(max_copies)
    uniform = col("draw")
    numerator = uniform * (1 - fraction)
    priority = (
        numerator / (numerator + fraction * (1 - uniform)) * ((1 << _PRIORITY_BITS) - 1)
    )
    return when(~_is_large_in_draws("decided"), floor(priority))


def _find_priority_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Find the priority at which each source meets its target, and how many tied rows still fit.

    The `cutoff` is found by radix selection on token sums per digit, so no source is ever sorted.
    """
    queue = lookup(doc_sizes, sources, ["source"])
    queue = queue.select(
        "source", "size", _sampling_priority(max_copies).alias("priority")
    )
    queue = materialize(queue.filter(isnotnull("priority")), "mix-queue")
    state = sources.select("source", "wanted", lit(0).alias("cutoff"))
    window = Window.partitionBy("source").orderBy("cutoff")
    remaining_budget = col("wanted") - (F.sum("tokens").over(window) - col("tokens"))
    for shift in reversed(range(0, _PRIORITY_BITS, _DIGIT_BITS)):
        buckets = (
            lookup(queue, materialize(state, "mix-cutoffs"), ["source"], "inner")
            .filter(shiftright("priority", shift + _DIGIT_BITS) == col("cutoff"))
            .groupBy("source", "wanted", shiftright("priority", shift).alias("cutoff"))
            .agg(F.sum("size").alias("tokens"), count("*").alias("tied"))
            .withColumn("wanted", remaining_budget)
        )
        state = last_per_key(buckets.filter(col("wanted") >= 0), ["source"], ["cutoff"])
    tie_quota = least(F.round(col("wanted") / col("tokens") * col("tied")), "tied")
    return state.select(
        "source", "cutoff", "tied", tie_quota.cast("bigint").alias("fitting")
    )


def _with_copies(rows: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """Add `rate` and `copies`. Rows tied at a cutoff are ranked only if some but not all fit."""
    joined = lookup(rows, plan, ["source"]).withColumn(
        "priority", _sampling_priority(max_copies)
    )
    priority = col("priority")
    cutoff = col("cutoff")
    tie_quota = col("fitting")
    needs_tiebreak = (tie_quota > 0) & (tie_quota < col("tied"))
    ranked = joined.withColumn("turn", col("tied"))
    if not plan.filter(needs_tiebreak).isEmpty():
        is_tied = coalesce(needs_tiebreak & (priority == cutoff), lit(False))
        tied_rows = joined.filter(is_tied).withColumn(
            "repeat", monotonically_increasing_id()
        )
        tied_rows = materialize(tied_rows, "mix-ties")
        tied_rows = scan(
            tied_rows, ["source"], ["key", "repeat"], {"turn": RowNumber()}
        )
        ranked = ranked.filter(~is_tied).unionByName(tied_rows.drop("repeat"))
    is_sampled = (priority < cutoff) | (
        (priority == cutoff) & (col("turn") <= tie_quota)
    )
    copies = _whole_copies(max_copies) + when(
        is_sampled | _is_large_in_draws("raised"), 1
    ).otherwise(0)
    return ranked.withColumns({"rate": _sampling_rate(max_copies), "copies": copies})


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target for the standard mix."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize(
        read_table(spark, data_dir).select("doc_id", "source", size), "sizes"
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(doc_sizes, size=col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
