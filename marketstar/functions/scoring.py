"""RFM scoring rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven customer segments, as the segment rule names them.
SEGMENTS = ("Champions", "Needs Attention", "High-Value New", "New / Promising",
            "At Risk (High Value)", "At Risk", "Lost / Low Value")


def frequency_score(frequency: Column) -> Column:
    """Fixed thresholds: 4 or more orders score 4, three 3, two 2, anything else 1."""
    return (F.when(frequency >= 4, 4).when(frequency == 3, 3).when(frequency == 2, 2)
            .otherwise(1).cast("int"))


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Segment of a person from the three 1-4 scores.

    Recent buyers (R >= 3) split on repeat buying and spend; lapsed buyers
    (R <= 2) with high spend are at risk, the rest lost or low value.
    """
    recent = recency >= 3
    repeat = frequency >= 2
    high_spend = monetary >= 3
    return (F.when(recent & repeat & high_spend, "Champions")
            .when(recent & repeat, "Needs Attention")
            .when(recent & high_spend, "High-Value New")
            .when(recent, "New / Promising")
            .when(high_spend & repeat, "At Risk (High Value)")
            .when(high_spend, "At Risk")
            .otherwise("Lost / Low Value"))
