"""Estimate the effect of each customer attribute on order value, controlling for the others."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.functions.measures import is_base_currency, sum_or_zero
from mealmart.operators.frames import create_local_df

ADULT_AGE_RANGE = (18, 100)


def fit_spend_effects(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Fit least-squares coefficients for log order amount, using INR orders with a positive amount.

    A customer's orders all share the same regressors, so the normal equations are aggregated from
    one row per customer. The regressors are integers and the system is solved in exact rational
    arithmetic, so singularity is detected reliably. If it is singular, all coefficients are null.
    """
    spend = (
        orders.where(is_base_currency() & (F.col("sales_amount") > 0))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(F.log("sales_amount")).alias("log_spend"),
        )
    )
    adults = users.where(
        F.col("age").between(*ADULT_AGE_RANGE) & F.col("family_size").isNotNull()
    )
    terms = _regression_terms()
    n_orders = F.col("n_orders").cast("decimal(16,0)")

    def build_gram_row(term: Column) -> Column:
        return F.array(
            *(sum_or_zero(n_orders * term * other) for other in terms.values())
        )

    total_orders, gram_matrix, moments = (
        spend.join(adults, "user_id")
        .agg(
            sum_or_zero("n_orders"),
            F.array(*map(build_gram_row, terms.values())),
            F.array(
                *(sum_or_zero(term * F.col("log_spend")) for term in terms.values())
            ),
        )
        .first()
    )
    coefficients = _solve_linear_system(gram_matrix, moments) or [None] * len(terms)
    rows = [
        (term, coef, total_orders)
        for term, coef in zip(terms, coefficients, strict=True)
    ]
    schema = "term string, coefficient double, n_orders bigint"
    return create_local_df(orders.sparkSession, rows, schema)


def _regression_terms() -> dict[str, Column]:
    def build_indicator(column: str, value: str) -> Column:
        return F.col(column).eqNullSafe(value).cast("int")

    return {
        "intercept": F.lit(1),
        "age": F.col("age"),
        "family_size": F.col("family_size"),
        "female": build_indicator("gender", "FEMALE"),
        "married": build_indicator("marital_status", "Married"),
        "student": build_indicator("occupation", "Student"),
    }


def _solve_linear_system(
    matrix: Sequence[Sequence], rhs: Sequence[float]
) -> list[float] | None:
    """Solve the normal equations by Gauss-Jordan elimination.

    Return None on a zero pivot, which in normal equations implies linearly dependent terms.
    """
    rows = [
        [*map(Fraction, (*row, value))] for row, value in zip(matrix, rhs, strict=True)
    ]
    for index in range(len(rows)):
        pivot = rows[index][index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in rows[index]]
        rows = [
            [a - row[index] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in rows
        ]
        rows[index] = pivot_row
    return [float(row[-1]) for row in rows]
