"""Weighted sampling of a training mix over a hierarchy, such as domain, language and source.

A token budget is allocated top-down. Each node splits its budget among its children by weight,
capped at the capacity of each child's subtree, and any excess is redistributed to the siblings.
A shortfall therefore spills over to an ancestor's other branches only when all siblings are
exhausted as well. Each leaf then samples its documents in a seeded order, reshuffled per epoch,
until its budget is reached. Only DataFrame operations are used, and the texts are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.llm.columns import with_struct_fields
from mealmart.operators.frames import unique_column_name
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize_and_clean_up, materialize

UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixLevel:
    """One level of the sampling hierarchy.

    Attributes:
        name: String column or expression that assigns a document to a node; null maps to `unknown`.
        weights: Relative sibling weights, keyed by node name or by full path, such as "web/en".
            The path takes precedence. A node with weight 0 is never sampled, even to cover a
            shortfall elsewhere.
        default_weight: Weight of nodes not listed in `weights`.
    """

    name: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, path: Column) -> Column:
        weight_cases = [
            F.when(name == key, weight)
            for name in (F.array_join(path, "/"), F.element_at(path, -1))
            for key, weight in self.weights.items()
        ]
        return F.coalesce(*weight_cases, F.lit(self.default_weight)).cast("double")


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a training mix.

    Attributes:
        share: Token budget, as a multiple of the total tokens in documents with a positive weight.
        total_tokens: Fixed token budget that overrides `share`.
        max_epochs: Maximum number of times a document may be sampled. This also caps the budget.
        tokens: Column or expression with a document's token count; defaults to the word count of
            the full text. Null and negative counts are treated as 0.
    """

    levels: Sequence[MixLevel]
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0
    tokens: Column | str | None = None

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a mix needs a level, an epoch, and a budget that is not negative"
            )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Sample `docs`, returning one row per draw with leaf, n_tokens, epoch and draw_order.

        Each leaf takes the shortest prefix, ordered by epoch and `draw_order`, that reaches its
        budget, so it overshoots by less than one document. The order depends on the seed, epoch,
        doc_id and text, never on partitioning. Rows with the same doc_id and text are sampled
        together. Null and empty texts count as zero tokens, and a leaf without tokens gets no
        budget. Input columns are preserved unless an output column has the same name. Empty input
        produces empty output.
        """
        leaf_col, quota_col, epoch_col = (
            unique_column_name(name, docs) for name in ("_leaf", "_quota", "_epoch")
        )
        quotas = materialize_and_clean_up(
            docs.sparkSession, "quotas", lambda: self._quotas(docs)
        ).toDF(leaf_col, quota_col)
        docs_with_leaf = docs.withColumn(leaf_col, self._leaf())
        docs_with_quota = lookup(
            docs_with_leaf, quotas, leaf_col, "inner", spread_by=["doc_id"]
        )

        full_epochs = F.col(quota_col).full_epochs
        in_partial_epoch = self._order(_hash_document(), full_epochs) <= fill_null(
            F.col(quota_col).cutoff, -1
        )
        epochs = F.slice(
            F.sequence(F.lit(0), full_epochs),
            1,
            full_epochs + in_partial_epoch.cast("int"),
        )
        results = F.struct(
            F.array_join(leaf_col, "/").alias("leaf"),
            self._n_tokens().alias("n_tokens"),
            F.col(epoch_col).alias("epoch"),
            self._order(_hash_document(), F.col(epoch_col)).alias("draw_order"),
        )
        return with_struct_fields(
            docs_with_quota.withColumn(epoch_col, F.explode(epochs)), results
        ).drop(leaf_col, quota_col, epoch_col)

    def budgets(self, docs: DataFrame) -> DataFrame:
        """Return each leaf's path, n_docs, token supply and token budget.

        Leaves with zero weight or no tokens are omitted.
        """
        return self._budgets(self._sizes(docs))

    def _sizes(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            self._leaf().alias("path"),
            _hash_document().alias("doc"),
            self._n_tokens().alias("n_tokens"),
        )

    def _budgets(self, doc_sizes: DataFrame) -> DataFrame:
        leaves = doc_sizes.groupBy("path").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
        )
        for depth, level in enumerate(self.levels, 1):
            leaves = leaves.where(level.weight(F.slice("path", 1, depth)) > 0)
        leaves = materialize(leaves.where(F.col("supply") > 0), "leaves")

        parent_budgets = None
        for depth, level in enumerate(self.levels, 1):
            nodes = (
                leaves.groupBy(F.slice("path", 1, depth).alias("path"))
                .agg(F.sum("supply").alias("supply"))
                .withColumn("parent", F.slice("path", 1, depth - 1))
                .withColumn("weight", level.weight(F.col("path")))
            )
            if parent_budgets is None:
                with_parent_budget = nodes.withColumn("available", self._total())
            else:
                with_parent_budget = nodes.join(
                    parent_budgets.toDF("parent", "available"), "parent"
                )
            parent_budgets = _allocate_budget(
                with_parent_budget.withColumn(
                    "capacity", F.col("supply") * self.max_epochs
                )
            )
        return leaves.join(parent_budgets, "path")

    def _total(self) -> Column:
        if self.total_tokens is not None:
            return F.lit(self.total_tokens).cast("bigint")
        return F.round(F.sum("supply").over(Window.partitionBy("parent")) * self.share)

    def _quotas(self, docs: DataFrame) -> DataFrame:
        """Compute each leaf's number of full epochs and its partial epoch's `draw_order` cutoff.

        Leaves can be heavily skewed, so the running total is computed in two stages: across bands
        of the draw order, then within the band where the budget is reached. Each window handles
        at most roughly the square root of the leaf's row count.
        """
        doc_sizes = materialize(self._sizes(docs), "sizes")
        sampling_plan = self._budgets(doc_sizes).select(
            "path",
            F.expr("budget div supply").cast("int").alias("full_epochs"),
            (F.col("budget") % F.col("supply")).alias("wanted"),
            F.ceil(F.sqrt("n_docs")).alias("n_bands"),
        )
        sampling_plan = materialize(sampling_plan, "budgets")
        banded_docs = (
            lookup(doc_sizes, sampling_plan, "path", "inner")
            .withColumn("cutoff", self._order(F.col("doc"), F.col("full_epochs")))
            .withColumn("band", F.floor(F.col("cutoff") / 2.0**63 * F.col("n_bands")))
        )
        cutoff_bands = materialize(
            _find_budget_cutoff(banded_docs, "band"), "last-bands"
        )
        cutoff_band_docs = lookup(
            banded_docs.drop("wanted"), cutoff_bands, ["path", "band"], "inner"
        )
        cutoffs = _find_budget_cutoff(cutoff_band_docs, "cutoff").drop("wanted")
        return sampling_plan.join(cutoffs, "path", "left").select(
            "path", F.struct("full_epochs", "cutoff").alias("quota")
        )

    def _leaf(self) -> Column:
        return F.array(*(fill_null(level.name, UNKNOWN) for level in self.levels))

    def _n_tokens(self) -> Column:
        count = (
            F.regexp_count("text", F.lit(r"\S+"))
            if self.tokens is None
            else self.tokens
        )
        return F.greatest(count, F.lit(0)).cast("bigint")

    def _order(self, doc_hash: Column, epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), epoch, doc_hash), 1)


def _hash_document() -> Column:
    return F.xxhash64("doc_id", "text")


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Split the `available` tokens among sibling nodes into integer budgets.

    Uses weighted water-filling: allocations are proportional to weight and capped at capacity.
    With siblings sorted by capacity / weight, assuming that the first k are saturated gives a
    candidate level (tokens per unit of weight) for the rest. The true level is the maximum over k.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    reverse_window = sibling_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining_budget = F.col("available") - _exclusive_prefix_sum(
        "capacity", saturation_window
    )
    allocation = F.least(
        "capacity", F.max("level").over(sibling_window) * F.col("weight")
    )
    # Rounding the running total keeps the sum of the budgets exact.
    prefix_sum = _exclusive_prefix_sum("portion", saturation_window)
    budget = F.round(prefix_sum + F.col("portion")) - F.round(prefix_sum)
    return (
        nodes.withColumn(
            "level", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn("portion", allocation)
        .select("path", F.least(budget.cast("bigint"), "capacity").alias("budget"))
    )


def _find_budget_cutoff(docs: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's running token total reaches `wanted`.

    In the result, `wanted` is the number of tokens still needed from rows with that value.
    """
    token_counts = docs.groupBy("path", "wanted", order_col).agg(
        F.sum("n_tokens").alias("size")
    )
    remaining_tokens = F.col("wanted") - _exclusive_prefix_sum(
        "size", Window.partitionBy("path").orderBy(order_col)
    )
    return (
        token_counts.withColumn("wanted", remaining_tokens)
        .where(F.col("wanted").between(1, F.col("size")))
        .drop("size")
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return fill_null(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), 0
    )
