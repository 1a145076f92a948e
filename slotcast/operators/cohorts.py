"""Aggregation of cohort facts by targeting attribute, and imputation of missing attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import sums
from slotcast.functions.tags import split_cohort_tags, decode_tags
from slotcast.functions.text import null_to_empty, translate
from slotcast.operators.grouping import (
    compare_distributions,
    repartition_by_keys,
    salt_null_key,
)
from slotcast.operators.watching import DEFAULT_LANGUAGES
from slotcast.sources.lookups import Lookups
from slotcast.sources.scratch import collect_bounded, materialize

COHORT_ATTRIBUTES = (
    "country",
    "platform",
    "city",
    "state",
    "language",
    "gender",
    "age",
    "nccs",
    "price",
)
MEASURES = ("ad_time", "reach")

# Blank values of these attributes are imputed from the known ones. The others may be sold as blank.
IMPUTED_ATTRIBUTES = ("gender", "age", "country", "language", "platform", "nccs")

# Avoids division by zero when a measure sums to zero over an attribute's known values.
MIN_KNOWN_TOTAL = 0.00001


def decode(facts: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode each row's cohort tags into ``gender``, ``age``, ``nccs`` and ``price`` columns."""
    return facts.withColumns(
        decode_tags(
            split_cohort_tags("cohort"), lookups["age_tag"], lookups["price_tag"]
        )
    )


def roll_up(facts: DataFrame, lookups: Lookups) -> DataFrame:
    """Sum the measures by day and cohort attributes. Summed reach is a weight, not a distinct count."""
    filled_cols = {
        name: null_to_empty(name) for name in ("country", "platform", "city", "state")
    }
    language = F.when(F.col("language").startswith("english"), "english").otherwise(
        null_to_empty("language")
    )
    decoded = decode(facts, lookups).withColumns({**filled_cols, "language": language})
    return decoded.groupBy("cd", *COHORT_ATTRIBUTES).agg(*sums(MEASURES))


def compare_attribute_shares(rollup: DataFrame, sample: DataFrame) -> DataFrame:
    """Compare the ad time distributions of a rollup and its sample, per day and attribute."""
    distributions = (
        df.unpivot(
            ["cd", F.col("ad_time").alias("weight")],
            list(COHORT_ATTRIBUTES),
            "attribute",
            "value",
        )
        for df in (rollup, sample)
    )
    comparison = compare_distributions(
        *distributions, ["cd", "attribute"], "value", keep_left=True
    )
    return comparison.withColumnRenamed("items", "distinct_values").withColumn(
        "empty_sample", F.isnull("cosine")
    )


class ProportionalImputer:
    """Imputes blank attributes by allocating a row's measures proportionally across the known values.

    The proportions are fitted once, per attribute and measure, on the given facts.
    """

    def __init__(
        self, facts: DataFrame, attributes: Sequence[str], measures: Sequence[str]
    ):
        self.attributes = attributes
        self.measures = measures
        self._known = materialize(
            facts.unpivot(list(measures), list(attributes), "_attribute", "_value")
            .filter(F.col("_value") != "")
            .groupBy("_attribute", "_value")
            .agg(*(F.sum(measure).alias(f"_{measure}") for measure in measures))
        )
        totals = self._known.groupBy("_attribute").agg(
            *(F.sum(f"_{measure}").alias(measure) for measure in measures)
        )
        self._totals = {
            row["_attribute"]: row
            for row in collect_bounded(totals, len(attributes), "attributes")
        }

    def _divisor(self, attribute: str, measure: str) -> float:
        return float(max(self._totals[attribute][measure], MIN_KNOWN_TOTAL))

    def spread(self, df: DataFrame, sparse: bool = False) -> DataFrame:
        """Expand each blank into all known values, then sum the measures by the remaining columns.

        Only blank rows match in each join, and they are partially aggregated before the single shuffle.
        An attribute with no known values stays blank.

        Set ``sparse`` when rows rarely share their other columns, so map-side aggregation saves little.
        The shuffle then happens before the last attribute's join fans out the rows. Each task runs that
        join plus the partial and final aggregations, so it is given half as many rows to compensate.
        """
        group_cols = [name for name in df.columns if name not in self.measures]
        for attribute in filter(self._totals.__contains__, self.attributes):
            if sparse and attribute == self.attributes[-1]:
                df = repartition_by_keys(
                    df,
                    [name for name in group_cols if name not in self.attributes],
                    split=2,
                )
            join_key = salt_null_key(F.when(F.col(attribute) == "", attribute), df)
            weighted_measures = {
                name: F.col(name)
                * F.coalesce(
                    F.col(f"_{name}") / self._divisor(attribute, name), F.lit(1.0)
                )
                for name in self.measures
            }
            df = (
                df.join(self._known, join_key == F.col("_attribute"), "left")
                .withColumns(
                    {attribute: F.coalesce("_value", attribute), **weighted_measures}
                )
                .select(*group_cols, *self.measures)
            )
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).cast("double").alias(name) for name in self.measures)
        )

    def surviving(self, measure: str) -> Column:
        """Return a row's total measure after imputation: unchanged unless the known values sum to near zero."""
        retention_factors = (
            F.when(F.col(attribute) == "", total[measure] / MIN_KNOWN_TOTAL).otherwise(
                1.0
            )
            for attribute, total in self._totals.items()
            if total[measure] < MIN_KNOWN_TOTAL
        )
        return reduce(mul, retention_factors, F.col(measure))


def collapse_to_sellable_cohorts(rollup: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate cohorts into sellable groups. For large cities, the state is looked up from the city."""
    other = F.lit("other")
    state = translate(F.col("city"), lookups["city_state"])
    group_exprs = {
        "platform": translate(F.col("platform"), lookups["platform_group"]),
        "city": F.nvl2(state, "city", other),
        "state": F.coalesce(state, other),
        "language": F.when(
            F.col("language").isin(*DEFAULT_LANGUAGES), F.col("language")
        ).otherwise(other),
        **{
            name: F.when(F.col(name) == "", other).otherwise(F.col(name))
            for name in ("gender", "nccs")
        },
    }
    return (
        rollup.groupBy(*COHORT_ATTRIBUTES)
        .agg(*sums(MEASURES))
        .withColumns(group_exprs)
        .filter(F.isnotnull("platform"))
        .groupBy(*group_exprs)
        .agg(*sums(MEASURES), F.count("*").alias("source_cohorts"))
    )
