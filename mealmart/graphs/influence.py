"""PageRank of restaurants in the bipartite customer-restaurant graph.

The random walk moves from a restaurant to a customer and on to the next restaurant, with edges
weighted by order count. Computing the two hops separately keeps each iteration linear in the
number of edges; the restaurant-to-restaurant graph is never built.

The walk is reversible, so the transition matrix has eigenvalues between 0 and 1. Chebyshev
acceleration (Golub and Varga, 1961) uses this to reduce the error by a factor of 0.44 per iteration
instead of 0.85.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.graphs.network import sum_orders_by_key
from mealmart.operators.joins import lookup
from mealmart.runtime.scratch import materialize

_CONVERGENCE_CHECK_INTERVAL = 3


def compute_restaurant_influence(
    visits: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.008,
    max_steps: int = 99,
) -> DataFrame:
    """Return each restaurant's order count and influence, its PageRank scaled to a mean of 1.

    `visits` comes from `network.visits`. The walk teleports to a random restaurant with probability
    1 - `damping`. Iteration stops once every restaurant's relative error is bounded by `tolerance`.
    """
    ranks = _initialise_ranks(visits, damping)
    checkpoint = None
    relaxation = 2 / (2 - damping)
    extrapolated_rank = relaxation * F.col("walked") + (1 - relaxation) * F.col(
        "estimate"
    )
    for step, weight in zip(
        range(1, max_steps + 1), _generate_chebyshev_weights(damping), strict=False
    ):
        ranks = checkpoint = materialize(
            _propagate_ranks(ranks, visits, damping), "influence", supersedes=checkpoint
        )
        if (
            step % _CONVERGENCE_CHECK_INTERVAL == 0
            and _compute_error_bound(ranks, damping) <= tolerance
        ):
            return ranks.select("r_id", "n_orders", F.col("walked").alias("influence"))
        ranks = ranks.select(
            "r_id",
            "n_orders",
            (weight * extrapolated_rank + (1 - weight) * F.col("earlier")).alias(
                "estimate"
            ),
            F.col("estimate").alias("earlier"),
        )
    raise RuntimeError(f"influence did not settle within {max_steps} steps")


def _initialise_ranks(visits: DataFrame, damping: float) -> DataFrame:
    """Seed ranks from order counts, which are proportional to the ranks without teleportation."""
    restaurants = materialize(sum_orders_by_key(visits, "r_id"), "influence")
    [mean_orders] = restaurants.agg(fill_null(F.avg("n_orders"), 1.0)).first()
    initial_rank = 1 - damping + damping * F.col("n_orders") / mean_orders
    return restaurants.withColumns({"estimate": initial_rank, "earlier": initial_rank})


def _propagate_ranks(ranks: DataFrame, visits: DataFrame, damping: float) -> DataFrame:
    """Apply one PageRank iteration to `estimate` and add the result as the `walked` column.

    Each restaurant and customer distributes its rank evenly across its orders as `per_order`.
    """
    contribution = F.col("per_order") * F.col("n_orders")
    restaurants = ranks.select(
        "r_id", (F.col("estimate") / F.col("n_orders")).alias("per_order")
    )
    customers = (
        lookup(visits, restaurants, "r_id")
        .groupBy("user_id")
        .agg((F.sum(contribution) / F.sum("n_orders")).alias("per_order"))
    )
    passthrough_columns = [
        F.max(name).alias(name) for name in ranks.columns if name != "r_id"
    ]
    return (
        lookup(visits, customers, "user_id")
        .select("r_id", contribution.alias("received"))
        .unionByName(ranks, allowMissingColumns=True)
        .groupBy("r_id")
        .agg(
            *passthrough_columns,
            (1 - damping + damping * F.sum("received")).alias("walked"),
        )
    )


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    spectral_radius_squared = (damping / (2 - damping)) ** 2
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius_squared * weight / 4)
        yield weight


def _compute_error_bound(ranks: DataFrame, damping: float) -> float:
    """Bound every restaurant's relative error using the residual of the last iteration.

    The error is the residual summed over all later iterations. Two residual components have a known
    sum: the uniform teleport term sums to the true influence, and a term proportional to order
    counts is stationary under the walk. The residual can therefore be split at any uniform level,
    with the excess assigned to the second component. The tightest bound over several levels is used.
    """
    teleport_prob = 1 - damping
    residual = F.abs(F.col("walked") - F.col("estimate")) / teleport_prob
    orders_per_influence = F.max(
        F.col("n_orders") / F.greatest("estimate", F.lit(teleport_prob))
    )
    bounds = []
    for level in (0.0, 1e-5, 1e-4, 1e-3, 2e-3, 4e-3, 6e-3):
        excess_per_order = F.max(
            F.greatest(residual - level, F.lit(0.0)) / F.col("n_orders")
        )
        bounds.append(level + excess_per_order * orders_per_influence)
    return ranks.agg(fill_null(F.least(*bounds), 0.0)).first()[0]
