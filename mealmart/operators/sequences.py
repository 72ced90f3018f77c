"""Skew-tolerant lag, lead and running totals.

A window partitioned by key processes each key in one task, which works for all but hot keys. Those
are range-partitioned by key and sort order, splitting each into many slices. Windows run within
each slice, and one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mealmart.functions.measures import fill_null
from mealmart.operators.joins import lookup
from mealmart.operators.partitioning import split_hot_keys
from mealmart.runtime.scratch import materialize


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by a non-null `key` and sorted by `order`, ascending with nulls first.

    The order columns must uniquely identify a row within its key.
    """

    ordinary: DataFrame
    sliced: DataFrame | None
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Build sequences, materializing slices since Spark resamples range bounds per action."""
        ordinary_df, hot_df = split_hot_keys(materialize(df, "sequences"), [key])
        if hot_df is None:
            return cls(ordinary_df, None, key, order)
        sliced_df = hot_df.repartitionByRange(key, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(ordinary_df, materialize(sliced_df, "slices"), key, order)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> "Sequences":
        """Filter the sequences to rows that satisfy `condition`."""
        filtered = replace(self, ordinary=self.ordinary.where(condition))
        if self.sliced is None:
            return filtered
        return replace(
            filtered, sliced=materialize(self.sliced.where(condition), "slices")
        )

    def with_previous(self, name: str, value: Column) -> "Sequences":
        """Add the lag of `value`, which must be non-null. Each key's first row gets null."""
        last_value = F.max_by(value, F.struct(*self.order))
        carry = F.lag("_summary").over(self._across_slices())
        return self._with_column(name, F.lag(value), last_value, carry, F.coalesce)

    def with_next(self, name: str, value: Column) -> "Sequences":
        """Add the lead of `value`, which must be non-null. Each key's last row gets null."""
        first_value = F.min_by(value, F.struct(*self.order))
        carry = F.lead("_summary").over(self._across_slices())
        return self._with_column(name, F.lead(value), first_value, carry, F.coalesce)

    def with_running_total(self, name: str, value: Column) -> "Sequences":
        """Add the cumulative sum of `value`, which must be non-null, including the current row."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = F.sum("_summary").over(preceding_slices)
        return self._with_column(
            name,
            F.sum(value),
            F.sum(value),
            carry,
            lambda local_sum, offset: local_sum + fill_null(offset, 0),
        )

    def _with_column(
        self,
        name: str,
        window_function: Column,
        slice_aggregate: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "Sequences":
        """Add a column that evaluates `window_function` over each key's full sequence.

        Args:
            slice_aggregate: The per-slice aggregate exposed to other slices as `_summary`.
            carry: The value carried into a slice, computed from the other slices' summaries.
            combine: Merges a row's slice-local result with the carry.
        """
        key_window = Window.partitionBy(self.key).orderBy(*self.order)
        result = replace(
            self,
            ordinary=self.ordinary.withColumn(name, window_function.over(key_window)),
        )
        if self.sliced is None:
            return result

        slice_keys = [self.key, "_slice"]
        summary_df = self.sliced.groupBy(*slice_keys).agg(
            slice_aggregate.alias("_summary")
        )
        carry_df = summary_df.select(*slice_keys, carry.alias("_carry"))
        local_result = window_function.over(
            Window.partitionBy(*slice_keys).orderBy(*self.order)
        )
        sliced_df = (
            lookup(self.sliced, carry_df, slice_keys)
            .withColumn(name, combine(local_result, F.col("_carry")))
            .drop("_carry")
        )
        return replace(result, sliced=sliced_df)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("_slice")
