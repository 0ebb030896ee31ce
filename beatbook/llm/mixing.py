"""Mixing sources to target weights, by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with as many full epochs as fit. For the remainder, each document gets an exponential
sampling key divided by its quality weight, and documents are selected in key order until the target size is reached.

Only keys and sizes are sorted, and large sources are split across tasks. This yields one cutoff per source, which is
compared with each document's key, so document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED, uniform
from beatbook.llm.documents import (
    WORD_PATTERN,
    packed,
    row_key,
    unpack_rows,
    whole_text,
)
from beatbook.llm.steps import stored
from beatbook.operators.bounded import collect_at_most, create_small_dataframe
from beatbook.operators.keys import null_safe_join
from beatbook.operators.running import RunningAggregate, with_running_aggregates
from beatbook.storage.scratch import scratch_scope

# One row per source is collected and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

_MIN_QUALITY = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """Splits ``total`` times the corpus size by ``weights``, capping each source at ``max_epochs`` times its size.

    Weights are either a mapping by source, where missing sources get 0, or a sequence cycled over the sources in
    code point order. Null is treated as a separate source and sorts last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return each source's target size. Budget above a source's cap is redistributed to the others by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = (
            self.weights
            if isinstance(self.weights, Mapping)
            else dict(zip(sources, cycle(self.weights)))
        )
        active_weights = {
            source: Fraction(weights[source])
            for source in sources
            if weights.get(source)
        }
        targets = dict.fromkeys(sources, Fraction(0))
        budget = Fraction(self.total) * sum(sizes.values())
        weight_left = sum(active_weights.values())
        for source in sorted(
            active_weights, key=lambda source: sizes[source] / active_weights[source]
        ):
            targets[source] = min(
                Fraction(self.max_epochs) * sizes[source],
                budget * active_weights[source] / weight_left,
            )
            budget = budget - targets[source]
            weight_left = weight_left - active_weights[source]
        return targets


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for a null text."""
    return F.regexp_count(whole_text(text), F.lit(WORD_PATTERN)).cast("bigint")


def heuristic_quality_weight(text: Column | str = "text") -> Column:
    """Return a model-free quality weight: 1 for only letters and whitespace, falling to 0 at 25% other characters."""
    n_other_chars = F.regexp_count(whole_text(text), F.lit(r"[^a-z \p{L}\p{M}\s]"))
    return F.greatest(F.lit(0.0), 1 - 4 * F.try_divide(n_other_chars, F.length(text)))


def mix(docs: DataFrame, config: MixtureConfig, **overrides: Column) -> DataFrame:
    """Return the mixed corpus, with only the input columns and one row per copy assigned by `allocate`."""
    allocated = _compute_allocation(docs, config, **overrides).filter(
        F.col("copies") > 0
    )
    return unpack_rows(
        allocated.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def allocate(docs: DataFrame, config: MixtureConfig, **overrides: Column) -> DataFrame:
    """Allocate by ``source``, adding ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (sampled size).

    The keywords ``size``, ``quality`` and ``identity`` override `word_count`, `heuristic_quality_weight` and the id
    and text that determine a row's sampling key. A null or negative size becomes 0. Quality is floored at 0.01,
    which also replaces null and NaN.

    Each source ends up within half a document of its target; a source with no words has target 0 and is not sampled.
    Duplicate rows get the same key, and if they tie at the cutoff only as many as fit are selected. The result
    depends only on the rows and the seed.
    """
    size, copies = F.col("size"), F.col("copies")
    return unpack_rows(
        _compute_allocation(docs, config, **overrides),
        size=size,
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=copies,
        taken=copies * size,
    )


def _compute_allocation(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    quality: Column | None = None,
    identity: Column | None = None,
) -> DataFrame:
    weight = F.greatest(
        F.nanvl(heuristic_quality_weight() if quality is None else quality, F.lit(0.0)),
        F.lit(_MIN_QUALITY),
    )
    rows = packed(
        docs,
        source=F.col("source").cast("string"),
        size=F.greatest(
            (word_count() if size is None else size).cast("bigint"), F.lit(0)
        ),
        key=-F.log1p(
            -uniform(row_key() if identity is None else identity, "mix", config.seed)
        )
        / weight,
    )
    plan = _build_sampling_plan(rows, config)
    schema = "source string, source_size bigint, target double, epochs int, cut_key double, cut_size bigint"
    plan_df = create_small_dataframe(
        docs.sparkSession, plan, f"{schema}, tied bigint, tied_taken bigint"
    )
    with_plan = null_safe_join(rows, F.broadcast(plan_df), ["source"], "inner")

    def with_copies(df: DataFrame, tie_index: Column) -> DataFrame:
        sort_key = F.struct("key", "size", tie_index.cast("bigint"))
        cutoff = F.struct("cut_key", "cut_size", "tied_taken")
        copies = F.col("epochs") + (sort_key < cutoff).cast("int")
        return df.select("row", "size", "source_size", "target", copies.alias("copies"))

    if all(n_selected in (0, n_tied) for *_, n_tied, n_selected in plan):
        return with_copies(with_plan, F.lit(0))
    at_cutoff = (F.col("key") == F.col("cut_key")) & (
        F.col("size") == F.col("cut_size")
    )
    ties = stored(
        with_plan.filter(at_cutoff).withColumn(
            "place", F.monotonically_increasing_id()
        ),
        "tied",
    )
    order_by = ["values", "place"]
    ties = ties.withColumn("values", F.xxhash64(F.col("row").cast("string")))
    ranked = with_running_aggregates(
        ties,
        ["source"],
        order_by,
        {"before": RunningAggregate("sum", F.lit(1), "before")},
    )
    return with_copies(with_plan.filter(~at_cutoff), F.lit(0)).unionByName(
        with_copies(ranked, F.col("before"))
    )


def _build_sampling_plan(rows: DataFrame, config: MixtureConfig) -> list[tuple]:
    """Return each source's size, target, full epochs and cutoff. Keys are non-negative, so cutoff -1 selects none."""
    with scratch_scope():
        key_counts = stored(
            rows.groupBy("source", "key", "size").agg(F.count("*").alias("tied")),
            "draws",
        )
        totals = key_counts.groupBy("source").agg(F.sum(F.col("size") * F.col("tied")))
        sizes = dict(collect_at_most(totals, MAX_SOURCES, "sources"))
        targets = config.targets(sizes)
        epoch_splits = {
            source: divmod(target, sizes[source] or 1)
            for source, target in targets.items()
        }
        remainders = {
            source: float(remainder)
            for source, (_, remainder) in epoch_splits.items()
            if remainder
        }
        cutoffs = {
            source: cutoff for source, *cutoff in _find_cutoffs(key_counts, remainders)
        }
    return [
        (
            source,
            sizes[source],
            float(targets[source]),
            epochs,
            *cutoffs.get(source, (-1.0, 0, 0, 0)),
        )
        for source, (epochs, _) in epoch_splits.items()
    ]


def _find_cutoffs(
    key_counts: DataFrame, remainders: Mapping[str | None, float]
) -> list[Row]:
    """Find the key and size where each source's running total reaches its remainder, with tied and selected counts."""
    budgets = create_small_dataframe(
        key_counts.sparkSession, remainders.items(), "source string, rest double"
    )
    group_size = F.col("size") * F.col("tied")
    remaining = F.col("rest") - F.col("before")
    running_totals = with_running_aggregates(
        null_safe_join(key_counts, F.broadcast(budgets), ["source"], "inner"),
        ["source"],
        ["key", "size"],
        {"before": RunningAggregate("sum", group_size, "before")},
    )
    cutoffs = running_totals.filter((remaining > 0) & (remaining <= group_size))
    return cutoffs.select(
        "source",
        "key",
        "size",
        "tied",
        F.round(remaining / F.col("size")).cast("bigint"),
    ).collect()
