"""Approximate versions of the counting questions, for very large extracts.

They read the same rows as their exact counterparts but replace the exact
distinct count, group count or sort with a mergeable sketch, which removes
the final shuffle of distinct values.  Error bounds are those of the
sketches in :mod:`roadlens.operators.sketches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.functions.text import parse_age
from roadlens.operators.sketches import approx_distinct, approx_quantiles, approx_top_values
from roadlens.plans.analyses import insured_severe_damage_units, males_on_fatal_units


def approx_male_fatal_crashes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes of units with over two deaths and a male person: ``crashes_estimate``."""
    return approx_distinct(males_on_fatal_units(units, persons), "CRASH_ID", "crashes_estimate")


def approx_insured_severe_damage_crashes(
    units: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """Estimated distinct crashes of insured, severely damaged units with a NO DAMAGE note."""
    qualifying = insured_severe_damage_units(units, charges, damages, distinct=False)
    return approx_distinct(qualifying, "CRASH_ID", "crashes_estimate")


def approx_distinct_vehicles(units: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL VIN texts: ``vins_estimate``."""
    return approx_distinct(units, "VIN", "vins_estimate")


def approx_top_makes(units: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes with the most unit rows, with estimated counts: ``VEH_MAKE_ID``, ``units_estimate``."""
    return approx_top_values(units, "VEH_MAKE_ID", k, "units_estimate")


def approx_person_age_quantiles(persons: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of recorded ages: ``age_p50``, ``age_p90``.

    An age is 1 to 3 digits after trimming blanks; ``NA``, empty and NULL
    are ignored.
    """
    return approx_quantiles(persons, parse_age("PRSN_AGE"), [0.5, 0.9], ["age_p50", "age_p90"])
