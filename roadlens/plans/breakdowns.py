"""Breakdowns, rankings and building-block queries over the crash tables.

These expose the intermediate results of the analyses (frequent-value
lists, damage levels, join fan-out) and break the headline counts down by
make, state, crash or unit, so a headline number can be traced back to the
rows behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.predicates import (
    COLOUR_PLACEHOLDERS,
    key_not_null,
    PLATE_STATE_PLACEHOLDERS,
    is_known_body_style,
    is_licensed_driver,
    is_plausible_vin,
    is_two_wheeler,
)
from roadlens.functions.text import contains_text, damage_level, is_severe_damage
from roadlens.operators.aggregates import add_measures, group_count, group_count_non_null, group_sums
from roadlens.operators.frequent import most_frequent
from roadlens.operators.joins import anti_join, distinct_keys, fanout_counts, keyed_counts, semi_join
from roadlens.operators.ranking import dense_rank_desc, top_per_group
from roadlens.operators.topk import numbered_top_n
from roadlens.plans.analyses import (
    frequent_colour_state_units,
    licensed_class_persons,
    make_casualty_totals,
    speed_charges,
)
from roadlens.sources.schemas import UNIT_KEY


def top_vehicle_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` colours with the most unit rows, ``NA`` left out: ``VEH_COLOR_ID``, ``units``."""
    return most_frequent(units, "VEH_COLOR_ID", n, COLOUR_PLACEHOLDERS, count_name="units")


def top_plate_states(units: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` plate states with the most unit rows, placeholders left out."""
    return most_frequent(units, "VEH_LIC_STATE_ID", n, PLATE_STATE_PLACEHOLDERS, count_name="units")


def common_colour_state_units(units: DataFrame, colours: int = 10, states: int = 25) -> DataFrame:
    """Unit rows of common colours and plate states, with their key, make, colour and state."""
    return frequent_colour_state_units(units, colours, states).select(
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"
    )


def unit_damage_levels(units: DataFrame, min_level: int = 4) -> DataFrame:
    """Per unit row: the level read from each damage scale and whether either exceeds ``min_level``."""
    return units.select(
        "CRASH_ID",
        "UNIT_NBR",
        damage_level("VEH_DMAG_SCL_1_ID").alias("level_1"),
        damage_level("VEH_DMAG_SCL_2_ID").alias("level_2"),
        is_severe_damage("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", min_level).alias("severe"),
    )


def units_without_insurance_charge(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Unit keys of unit rows with no ``NO INSURANCE`` charge on their unit key.

    Unit rows keep their multiplicity; rows with a NULL key part are always
    returned because no charge can match them.
    """
    uninsured = charges.where(contains_text("CHARGE", "NO INSURANCE"))
    return anti_join(units.select(*UNIT_KEY), uninsured, UNIT_KEY)


def crashes_with_no_damage_note(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crash ids of units whose crash has a damaged-property note containing NO DAMAGE."""
    no_damage = damages.where(contains_text("DAMAGED_PROPERTY", "NO DAMAGE"))
    crashes = units.select("CRASH_ID").distinct()
    return semi_join(crashes, no_damage, ["CRASH_ID"])


def top_make_per_body_style(units: DataFrame) -> DataFrame:
    """For each body style (NULL and placeholders included) the makes with the most unit rows, ties kept."""
    counts = group_count(units, ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"], "units")
    return top_per_group(counts, ["VEH_BODY_STYL_ID"], "units")


def top_charge_texts(charges: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent exact charge texts, numbered 1..n with ties cut by text."""
    counts = group_count(charges.where(F.col("CHARGE").isNotNull()), ["CHARGE"], "charges")
    ranked = numbered_top_n(counts, "charges", n, ["CHARGE"], position="position")
    return ranked.select("position", "CHARGE", "charges")


def speed_charge_fanout(units: DataFrame, charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Per unit key, the (unit row, speed charge, licensed-class person) combinations joined on it."""
    return fanout_counts(
        [(units, []), (speed_charges(charges), []), (licensed_class_persons(persons), [])],
        UNIT_KEY,
        name="triples",
        group_by=UNIT_KEY,
    )


def known_body_style_counts(units: DataFrame) -> DataFrame:
    """Unit rows per body style, placeholder and NULL styles dropped."""
    return group_count(units.where(is_known_body_style()), ["VEH_BODY_STYL_ID"], "units")


def crash_casualty_summary(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash id of the units table: unit rows, person rows, unit deaths and injuries.

    Both sides are aggregated by crash id before they meet, so a pile-up of
    dozens of units is one row on each side of the join.
    """
    per_crash = units.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("DEATH_CNT").alias("deaths"),
        F.sum("TOT_INJRY_CNT").alias("injuries"),
    )
    people = persons.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("persons"))
    joined = per_crash.join(people, "CRASH_ID", "left")
    return joined.select(
        "CRASH_ID", "units", F.coalesce("persons", F.lit(0)).alias("persons"), "deaths", "injuries"
    )


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make with its deaths, injuries, total and dense rank by total (NULL totals last)."""
    return dense_rank_desc(make_casualty_totals(units), "TOTAL_DEATH_INJURIES_CNT", "casualty_rank")


def casualty_makes_per_plate_state(units: DataFrame, max_rank: int = 3) -> DataFrame:
    """Within each plate state, the makes in the top ``max_rank`` dense ranks by deaths plus injuries."""
    sums = group_sums(
        units, ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"], {"_deaths": "DEATH_CNT", "_injuries": "TOT_INJRY_CNT"}
    )
    totals = sums.select("VEH_LIC_STATE_ID", "VEH_MAKE_ID", add_measures("_deaths", "_injuries").alias("total"))
    return top_per_group(totals, ["VEH_LIC_STATE_ID"], "total", max_rank=max_rank, name="state_rank")


def licensed_hit_and_run_by_state(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run unit and licensed-driver pairs per driver licence state."""
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    drivers = persons.where(is_licensed_driver())
    return fanout_counts([(hit_and_run, []), (drivers, ["DRVR_LIC_STATE_ID"])], UNIT_KEY, name="pairs")


def two_wheelers_by_plate_state(units: DataFrame) -> DataFrame:
    """Motorcycle unit rows per plate state (NULL and placeholders are groups)."""
    return group_count(units.where(is_two_wheeler()), ["VEH_LIC_STATE_ID"], "units")


def speeding_charges_by_make(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Unit and speed-charge pairs per make, over all units."""
    return fanout_counts([(units, ["VEH_MAKE_ID"]), (speed_charges(charges), [])], UNIT_KEY, name="pairs")


def uninsured_units_by_plate_state(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Unit rows with at least one NO INSURANCE charge on their unit key, per plate state.

    Unit rows are first counted per (unit key, state); each counted row
    then meets the distinct charged keys once, however many charges it has.
    """
    per_key = keyed_counts(units, UNIT_KEY, ["VEH_LIC_STATE_ID"], "_rows")
    uninsured = charges.where(contains_text("CHARGE", "NO INSURANCE"))
    charged = semi_join(per_key, uninsured, UNIT_KEY)
    return charged.groupBy("VEH_LIC_STATE_ID").agg(F.sum("_rows").alias("units"))


def severe_damage_units_by_make(units: DataFrame, min_level: int = 4) -> DataFrame:
    """Per make: all unit rows and those whose damage level on either scale exceeds ``min_level``."""
    severe = is_severe_damage("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", min_level)
    return units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(severe).alias("severe_units")
    )


def persons_per_unit(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """For every unit key without NULL parts: person rows and charge rows pointing at it, zeros included.

    All three sides are aggregated by unit key first, so the joins meet one
    row per key on each side.
    """
    keys = keyed_counts(units, UNIT_KEY, (), "_units").select(*UNIT_KEY)
    people = keyed_counts(persons, UNIT_KEY, (), "persons")
    charged = keyed_counts(charges, UNIT_KEY, (), "charges")
    joined = keys.join(people, UNIT_KEY, "left").join(charged, UNIT_KEY, "left")
    return joined.select(
        *UNIT_KEY,
        F.coalesce("persons", F.lit(0)).alias("persons"),
        F.coalesce("charges", F.lit(0)).alias("charges"),
    )


def repeat_vehicle_crashes(units: DataFrame, min_crashes: int = 2) -> DataFrame:
    """Vehicles (plausible VINs) found in at least ``min_crashes`` different crashes.

    A VIN counts when it is 17 characters of the VIN alphabet and not one
    character repeated, so placeholders such as ``NA``, ``0`` or
    ``XXXXXXXXXXXXXXXXX`` are left out.  ``crashes`` is the number of
    distinct crash ids, ``units`` the unit rows with that VIN.  Rows are first
    reduced per (VIN, crash), so a VIN repeated across many rows costs one
    partial row per task.
    """
    per_crash = (
        units.where(is_plausible_vin())
        .groupBy("VIN", "CRASH_ID")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_vin = per_crash.groupBy("VIN").agg(
        F.count("CRASH_ID").alias("crashes"), F.sum("_rows").alias("units")
    )
    return per_vin.where(F.col("crashes") >= min_crashes)


def fatal_units_by_licence_restriction(units: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per licence restriction: units whose driver holds it, and how many of those units had a death.

    ``units`` counts distinct complete unit keys listed with the restriction
    (a unit listed twice counts once); ``fatal_units`` counts those whose
    unit rows include one with ``DEATH_CNT > 0``.  Restriction texts are
    compared exactly (``NONE``, ``UNKNOWN`` and ``NA`` are ordinary values; a
    NULL restriction is a group).  Both sides are reduced to distinct unit
    keys before they meet, so repeated rows never reach the join.
    """
    listed = restrictions.where(key_not_null(*UNIT_KEY)).select(*UNIT_KEY, "DRVR_LIC_RESTRIC_ID").distinct()
    fatal = distinct_keys(units.where(F.col("DEATH_CNT") > 0), UNIT_KEY).withColumn("_fatal", F.lit(True))
    joined = listed.join(fatal, UNIT_KEY, "left")
    return joined.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.lit(1)).alias("units"), F.count("_fatal").alias("fatal_units")
    )


def crash_day_summary(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per crash of the unit table: deaths, injuries, whether a unit fled, and charges with a text.

    Both tables are counted per crash before they meet, so neither multiplies the other.
    """
    crashes = units.groupBy("CRASH_ID").agg(
        F.sum("DEATH_CNT").alias("deaths"),
        F.sum("TOT_INJRY_CNT").alias("injuries"),
        F.coalesce(F.bool_or(F.col("VEH_HNR_FL") == "Y"), F.lit(False)).alias("hit_and_run"),
    )
    charged = group_count_non_null(charges, ["CRASH_ID"], "CHARGE", "charges")
    return crashes.join(charged, "CRASH_ID", "left").withColumn("charges", F.coalesce("charges", F.lit(0)))


def endorsements_by_licence_class(persons: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Distinct units per driver licence class and endorsement held on the same unit."""
    drivers = persons.where((F.col("PRSN_TYPE_ID") == "DRIVER") & key_not_null(*UNIT_KEY)).select(*UNIT_KEY, "DRVR_LIC_CLS_ID").distinct()
    held = endorsements.where(key_not_null(*UNIT_KEY)).select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID").distinct()
    return drivers.join(held, UNIT_KEY).groupBy("DRVR_LIC_CLS_ID", "DRVR_LIC_ENDORS_ID").agg(F.count("*").alias("units"))
