"""Mix sources to target weights using hierarchical token budget allocation.

The hierarchy is domain, language, source, with sources as the leaves. Siblings split their parent's
budget by weight. A node's shortfall is redistributed to its siblings, and moves up a level only if
they are all exhausted. Each leaf then samples its documents in a new seeded order per epoch, up to
and including the document that reaches its budget.

Only ids and token counts are shuffled, and no leaf is ever sorted in a single task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from milepost.llm.tasks import column, unique_column_name
from milepost.operators.ranges import broadcast_if_small
from milepost.sources.scratch import materialize

# Placeholder for a null language or source, and the default domain for unmapped sources.
UNKNOWN = "unknown"

_LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class MixConfig:
    """Data mixture settings. Weights are relative to siblings, and 0 excludes a whole subtree.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the corpus token count. No
    leaf is sampled for more than `max_epochs`.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weight_maps = self.domain_weights, self.language_weights, self.source_weights
        values = [
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        values += [weight for weights in weight_maps for weight in weights.values()]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )

    def leaf(self) -> Column:
        """Return a document's leaf key as a struct of `domain`, `lang` and `source`."""
        lang, source = (
            coalesce(col(n).cast("string"), lit(UNKNOWN)) for n in _LEVELS[1:]
        )
        domain = _lookup_or_default(self.domain_of_source, source, UNKNOWN)
        return struct(
            *(part.alias(n) for part, n in zip((domain, lang, source), _LEVELS))
        )

    def weight(self, level: str) -> Column:
        weight_maps = self.domain_weights, self.language_weights, self.source_weights
        weights = {
            name: float(weight)
            for name, weight in weight_maps[_LEVELS.index(level)].items()
        }
        return _lookup_or_default(weights, col(level), float(self.default_weight))

    def order_key(self, epoch: Column) -> Column:
        """Return a document's seeded sort key for an epoch, in the range [0, 2 ** 63)."""
        return shiftrightunsigned(
            xxhash64(lit(self.seed), epoch.cast("long"), "doc_id"), 1
        )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a cheap approximation of the token count."""
    return size(array_remove(split(text, r"\s"), ""))


def mix_sources(docs: DataFrame, config: MixConfig, tokens: Column) -> DataFrame:
    """Return one row per sampled document and epoch, adding `domain`, `epoch` and `order_key`.

    Epochs are zero-based, and `tokens` is a document's token count. Documents are never split, so a
    leaf exceeds its budget by less than its last document's length. Null or negative token counts
    are treated as 0, and leaves without tokens are skipped. Rows in a leaf with the same `doc_id`,
    including null, are sampled together. The new columns overwrite existing columns of the same
    name. Empty input produces empty output.
    """
    doc_sizes = materialize(_sizes(docs, config, tokens))
    plans = materialize(_build_sampling_plans(doc_sizes, config))

    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    plans = broadcast_if_small(plans.select(struct("*").alias(plan_col)), plans.count())
    in_partial_epoch = config.order_key(plan["whole_epochs"]) <= plan["last_key"]
    n_epochs = plan["whole_epochs"] + when(in_partial_epoch, 1).otherwise(0)
    return (
        docs.join(plans, config.leaf() == plan["leaf"])
        .withColumn("domain", plan["leaf"]["domain"])
        .withColumn(
            "epoch", explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1)))
        )
        .withColumn("order_key", config.order_key(col("epoch")))
        .drop(plan_col)
    )


def resample_documents(docs: DataFrame, config: MixConfig, tokens: Column) -> DataFrame:
    """Return the rows sampled by `mix_sources`, preserving the input schema."""
    row = struct(*map(column, docs.columns)).alias("row")
    wrapped = docs.select("doc_id", "lang", "source", tokens.alias("tokens"), row)
    return mix_sources(wrapped, config, col("tokens")).select("row.*")


def compute_leaf_budgets(
    docs: DataFrame, config: MixConfig, tokens: Column
) -> DataFrame:
    """Return `n_docs`, `n_tokens` and `budget` per `domain`, `lang` and `source` in the mix."""
    return _allocate_leaf_budgets(_sizes(docs, config, tokens), config)


def _sizes(docs: DataFrame, config: MixConfig, tokens: Column) -> DataFrame:
    token_count = greatest(tokens.cast("long"), lit(0))
    return docs.select(
        config.leaf().alias("leaf"), "doc_id", token_count.alias("tokens")
    )


def _allocate_leaf_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    is_included = least(*map(config.weight, _LEVELS)) > 0
    leaves = materialize(
        doc_sizes.select("leaf.*", "tokens")
        .groupBy(*_LEVELS)
        .agg(count("*").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        .withColumn(
            "supply", when(is_included, floor(col("n_tokens") * config.max_epochs))
        )
    )
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = int(
            config.corpus_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0)
        )

    budgets = None
    for depth, level in enumerate(_LEVELS):
        parent_cols = _LEVELS[:depth]
        nodes = leaves.groupBy(*parent_cols, level).agg(F.sum("supply").alias("supply"))
        nodes = (
            nodes.join(budgets, parent_cols)
            if parent_cols
            else nodes.withColumn("budget", lit(total_budget))
        )
        budgets = _split_parent_budget(
            nodes.filter("supply > 0"), parent_cols, level, config.weight(level)
        )
    return leaves.drop("supply").join(budgets, _LEVELS)


def _split_parent_budget(
    nodes: DataFrame, parent_cols: list[str], level: str, weight: Column
) -> DataFrame:
    """Replace the parent's `budget` with each node's allocation, using weighted water-filling.

    Sorting by supply per unit weight puts the nodes that cannot fill their share first. These are
    capped at their supply. The others split the remainder, rounded so that it sums exactly.
    """
    supply = col("supply")
    budget = col("budget")
    is_capped = col("is_short")
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(supply / weight, level)
    remaining_budget = budget - (F.sum(supply).over(ordered_window) - supply)
    remaining_weight = F.sum(weight).over(
        ordered_window.rowsBetween(0, Window.unboundedFollowing)
    )
    uncapped_budget = budget - F.sum(when(is_capped, supply).otherwise(0)).over(
        sibling_window
    )
    cumulative_fraction = try_divide(
        "weight_so_far", F.max("weight_so_far").over(sibling_window)
    )
    share = col("given_so_far") - lag("given_so_far", 1, 0).over(ordered_window)
    allocation = when(is_capped, supply).otherwise(least(share, supply))
    return (
        nodes.withColumn(
            "is_short", supply * remaining_weight <= weight * remaining_budget
        )
        .withColumn(
            "weight_so_far",
            F.sum(when(is_capped, 0).otherwise(weight)).over(ordered_window),
        )
        .withColumn("given_so_far", floor(uncapped_budget * cumulative_fraction))
        .select(*parent_cols, level, allocation.alias("budget"))
    )


def _build_sampling_plans(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each `leaf` with its `whole_epochs` and the `last_key` of its final partial epoch.

    The sort keys of a leaf with n documents are bucketed into sqrt(n) ranges. One running total
    finds the range where the budget is reached, and a second finds the document in that range.
    """
    leaves = materialize(
        _allocate_leaf_budgets(doc_sizes, config).select(
            struct(*_LEVELS).alias("leaf"),
            expr("budget DIV n_tokens").alias("whole_epochs"),
            (col("budget") % col("n_tokens")).alias("needed"),
            ceil(sqrt("n_docs")).alias("ranges"),
        )
    )
    bucketed = (
        doc_sizes.join(
            broadcast_if_small(leaves.filter("needed > 0"), leaves.count()), "leaf"
        )
        .withColumn("last_key", config.order_key(col("whole_epochs")))
        .withColumn("range", floor(col("last_key") / 2.0**63 * col("ranges")))
    )
    cutoff_range_docs = bucketed.drop("needed").join(
        _find_token_cutoff(bucketed, "range"), ["leaf", "range"]
    )
    cutoff_keys = _find_token_cutoff(cutoff_range_docs, "last_key")
    return leaves.join(cutoff_keys, "leaf", "left").select(
        "leaf", "whole_epochs", "last_key"
    )


def _find_token_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's running token total reaches `needed`.

    In the result, `needed` is reduced by the tokens that precede that value.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    return (
        df.groupBy("leaf", "needed", order_col)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("needed", col("needed") - preceding_tokens)
        .filter(col("needed").between(1, col("tokens")))
        .drop("tokens")
    )


def _lookup_or_default(mapping: Mapping, key: Column, default: str | float) -> Column:
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return (
        coalesce(create_map(*entries)[key], lit(default)) if mapping else lit(default)
    )
