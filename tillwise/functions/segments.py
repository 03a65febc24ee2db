"""Business rules for assigning customers to age groups, value tiers and RFM segments.

RFM stands for recency, frequency and monetary value: time since the last purchase, purchase count and total spend.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, when


@dataclass(frozen=True)
class SegmentRules:
    """Segmentation thresholds and labels. Pairs are evaluated in order, and the first match sets the label."""

    # Exclusive upper age bound for each group.
    age_groups: tuple[tuple[int, str], ...] = (
        (25, "18-24"),
        (35, "25-34"),
        (45, "35-44"),
        (55, "45-54"),
        (65, "55-64"),
    )
    oldest_age_group: str = "65+"

    # Minimum total spend for each tier.
    value_tiers: tuple[tuple[float, str], ...] = (
        (1000, "High Value"),
        (500, "Medium Value"),
        (200, "Low Value"),
    )
    lowest_value_tier: str = "Very Low Value"

    # Each RFM score is 1 plus the number of thresholds the customer meets.
    recency_days_at_most: tuple[int, ...] = (30, 60, 90, 180)
    frequency_at_least: tuple[int, ...] = (3, 5, 7, 10)
    spend_at_least: tuple[float, ...] = (100, 200, 500, 1000)

    # Minimum total RFM score for each segment.
    rfm_segments: tuple[tuple[int, str], ...] = (
        (13, "Champions"),
        (11, "Loyal Customers"),
        (9, "Potential Loyalists"),
        (7, "New Customers"),
    )
    # Customers below those totals are at risk if their recency and monetary scores both reach this value. That
    # implies a total of at least 7, so the label is unreachable unless the lowest threshold above is raised.
    at_risk_score: int = 3
    at_risk_segment: str = "At Risk"
    lowest_rfm_segment: str = "Lost Customers"

    @property
    def best_rfm_segment(self) -> str:
        return self.rfm_segments[0][1]

    def age_group(self, age: Column) -> Column:
        """Return the age group; a null age maps to the oldest group."""
        return _first_matching_label(
            ((age < bound, label) for bound, label in self.age_groups),
            self.oldest_age_group,
        )

    def value_tier(self, spend_cents: Column) -> Column:
        """Return the value tier; null spend maps to the lowest tier."""
        cases = (
            (spend_cents >= round(min_spend * 100), label)
            for min_spend, label in self.value_tiers
        )
        return _first_matching_label(cases, self.lowest_value_tier)

    def recency_score(self, days: Column) -> Column:
        return _score(days <= bound for bound in self.recency_days_at_most)

    def frequency_score(self, purchase_count: Column) -> Column:
        return _score(purchase_count >= bound for bound in self.frequency_at_least)

    def monetary_score(self, spend_cents: Column) -> Column:
        return _score(
            spend_cents >= round(bound * 100) for bound in self.spend_at_least
        )

    def rfm_segment(
        self, total_score: Column, recency_score: Column, monetary_score: Column
    ) -> Column:
        cases = [(total_score >= bound, label) for bound, label in self.rfm_segments]
        cases.append(
            (
                least(recency_score, monetary_score) >= self.at_risk_score,
                self.at_risk_segment,
            )
        )
        return _first_matching_label(cases, self.lowest_rfm_segment)


DEFAULT_RULES = SegmentRules()


def _first_matching_label(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    return coalesce(
        *(when(condition, label) for condition, label in cases), lit(default)
    )


def _score(conditions: Iterable[Column]) -> Column:
    return sum(
        (when(condition, 1).otherwise(0) for condition in conditions),
        lit(1).cast("long"),
    )
