"""The ten crash analyses: DataFrames in, one lazy DataFrame out.

Each function takes the extract tables it reads and returns a typed result,
including the measure it ranks by.  Nothing runs until the caller acts on
the result.  Thresholds and cut-offs are keyword arguments whose defaults
are the standard questions.

Wherever a question counts joined rows ("pairs") the count is computed by
:func:`roadlens.operators.joins.fanout_counts` from per-unit-key counts:
the same number a plain inner join would produce, but without building the
joined rows and without skew from repeated unit keys.

Several questions are answered as their data allows, which is narrower or
wider than a casual reading suggests; each docstring says exactly what is
counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.predicates import (
    COLOUR_PLACEHOLDERS,
    PLATE_STATE_PLACEHOLDERS,
    is_car,
    is_killed_driver_without_airbag,
    is_known_body_style,
    is_known_ethnicity,
    is_licensed_class,
    is_licensed_driver,
    is_recorded_non_female,
    is_two_wheeler,
    key_not_null,
)
from roadlens.functions.text import contains_text, is_severe_damage
from roadlens.operators.aggregates import (
    add_measures,
    count_distinct_values,
    count_rows,
    group_count,
    group_sums,
)
from roadlens.operators.frequent import keep_frequent_values
from roadlens.operators.joins import anti_join, distinct_keys, fanout_counts, semi_join, total_fanout
from roadlens.operators.ranking import rank_band, top_per_group
from roadlens.operators.topk import top_k, top_row
from roadlens.sources.schemas import UNIT_KEY


# -- shared building blocks ---------------------------------------------------


def males_on_fatal_units(units: DataFrame, persons: DataFrame, min_deaths: int = 2) -> DataFrame:
    """MALE persons of units with more than ``min_deaths`` unit deaths.

    The deaths are the unit's own ``DEATH_CNT``; the male person may have
    survived, and deaths are never added across units of a crash.
    """
    # The rare side stays a plain filtered scan: Spark can then build a Bloom filter
    # from it that drops most male persons before they are shuffled.
    fatal = units.where((F.col("DEATH_CNT") > min_deaths) & key_not_null(*UNIT_KEY)).select(*UNIT_KEY)
    males = persons.where(F.col("PRSN_GNDR_ID") == "MALE")
    return males.join(fatal, UNIT_KEY, "left_semi")


def fatal_male_units(units: DataFrame, persons: DataFrame, min_deaths: int = 2) -> DataFrame:
    """Distinct unit keys with more than ``min_deaths`` unit deaths and a MALE person."""
    return distinct_keys(males_on_fatal_units(units, persons, min_deaths), UNIT_KEY)


def insured_severe_damage_units(
    units: DataFrame, charges: DataFrame, damages: DataFrame, min_level: int = 4, distinct: bool = True
) -> DataFrame:
    """Unit keys that qualify as insured, severely damaged, no-damage-noted.

    A unit qualifies when no charge on its unit key mentions ``NO
    INSURANCE``, some damaged-property note of its crash mentions ``NO
    DAMAGE`` (case-sensitive substrings), and the level read from either
    damage scale exceeds ``min_level``.  Body style is not checked, and a
    crash without any damaged-property note does not qualify.  With
    ``distinct`` off, a repeated unit row gives its key again.
    """
    severe = units.where(is_severe_damage("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", min_level))
    severe_keys = severe.select(*UNIT_KEY)
    if distinct:
        severe_keys = severe_keys.distinct()
    uninsured = charges.where(contains_text("CHARGE", "NO INSURANCE"))
    no_damage = damages.where(contains_text("DAMAGED_PROPERTY", "NO DAMAGE"))
    insured = anti_join(severe_keys, uninsured, UNIT_KEY)
    return semi_join(insured, no_damage, ["CRASH_ID"])


def frequent_colour_state_units(
    units: DataFrame, colours: int = 10, states: int = 25
) -> DataFrame:
    """Units whose colour is among the ``colours`` commonest and plate state among the ``states`` commonest.

    Both lists rank all units independently (the state list is not ranked
    within the common colours); ``NA`` colours and placeholder states are
    not ranked.  Repeated unit rows stay repeated.
    """
    # Both lists come from one small table of pair counts, so units are read twice, not three times.
    pairs = units.groupBy("VEH_COLOR_ID", "VEH_LIC_STATE_ID").agg(F.count("*").alias("_rows"))
    by_colour = keep_frequent_values(units, "VEH_COLOR_ID", colours, COLOUR_PLACEHOLDERS, pairs, "_rows")
    return keep_frequent_values(by_colour, "VEH_LIC_STATE_ID", states, PLATE_STATE_PLACEHOLDERS, pairs, "_rows")


def speed_charges(charges: DataFrame) -> DataFrame:
    """Charges whose text contains SPEED (case-sensitive)."""
    return charges.where(contains_text("CHARGE", "SPEED"))


def licensed_class_persons(persons: DataFrame) -> DataFrame:
    """Persons whose licence class is recorded and not UNLICENSED."""
    return persons.where(is_licensed_class())


def make_casualty_totals(units: DataFrame) -> DataFrame:
    """Per make: summed unit deaths, summed unit injuries and their total.

    Each sum ignores NULLs and is NULL when all its values are; the total is
    NULL when either sum is.
    """
    sums = group_sums(
        units, ["VEH_MAKE_ID"], {"TOTAL_DEATHS": "DEATH_CNT", "TOTAL_INJURIES": "TOT_INJRY_CNT"}
    )
    return sums.withColumn(
        "TOTAL_DEATH_INJURIES_CNT", add_measures("TOTAL_DEATHS", "TOTAL_INJURIES")
    )


def alcohol_positive_zip_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Alcohol-positive persons on cars, per driver ZIP text, for every ZIP.

    Pairs of a car (passenger car, 2- or 4-door) and a person on the same
    unit with a non-NULL ZIP and a result of exactly ``Positive``; person type
    is not checked.  ZIPs are compared as stored text.
    """
    cars = units.where(is_car())
    positive = persons.where(F.col("DRVR_ZIP").isNotNull() & (F.col("PRSN_ALC_RSLT_ID") == "Positive"))
    return fanout_counts([(cars, []), (positive, ["DRVR_ZIP"])], UNIT_KEY, name="people")


def body_style_ethnicity_counts(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Person and unit pairs per known body style and known ethnicity.

    Placeholder styles (``NA``, ``UNKNOWN``, ``NOT REPORTED``, ``OTHER...``)
    and ethnicities (``NA``, ``UNKNOWN``, ``OTHER``) and NULLs are dropped.
    """
    styles = units.where(is_known_body_style())
    people = persons.where(is_known_ethnicity())
    return fanout_counts(
        [(styles, ["VEH_BODY_STYL_ID"]), (people, ["PRSN_ETHNICITY_ID"])], UNIT_KEY, name="people"
    )


# -- the ten analyses --------------------------------------------------------


def male_fatal_crashes(units: DataFrame, persons: DataFrame, min_deaths: int = 2) -> DataFrame:
    """Crashes with a unit that had more than ``min_deaths`` deaths and carried a male.

    Counts distinct crash ids of units whose own death count exceeds the
    threshold and that have at least one person recorded exactly as MALE.
    It does not count killed males: the male may have survived.
    Result: one row, ``crashes``.
    """
    return count_distinct_values(fatal_male_units(units, persons, min_deaths), "CRASH_ID", "crashes")


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Unit rows whose upper-cased body style contains MOTORCYCLE.

    Police motorcycles count; rows are not de-duplicated and charges are not
    read.  Result: one row, ``units``.
    """
    return count_rows(units.where(is_two_wheeler()), "units")


def fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` car makes by killed drivers whose airbag did not deploy.

    Counts pairs of a car and a driver on the same unit whose own death
    count is positive and whose airbag is ``NOT DEPLOYED``: only the dead
    driver's own car, not other cars of the crash.  NULL and ``NA`` makes are
    ordinary groups.  Result: ``VEH_MAKE_ID``, ``total_crashes``.
    """
    cars = units.where(is_car())
    drivers = persons.where(is_killed_driver_without_airbag())
    # Killed drivers are few among persons, so their keys can filter the cars before the shuffle.
    pairs = fanout_counts(
        [(cars, ["VEH_MAKE_ID"]), (drivers, [])], UNIT_KEY, name="total_crashes", selective=1
    )
    return top_k(pairs, "total_crashes", k, ["VEH_MAKE_ID"])


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run unit and licensed-driver pairs on the same unit.

    A unit with two qualifying driver rows counts twice; the count equals
    the number of vehicles only when each unit has one driver row.
    Result: one row, ``pairs``.
    """
    hit_and_run = units.where(F.col("VEH_HNR_FL") == "Y")
    drivers = persons.where(is_licensed_driver())
    return total_fanout([(hit_and_run, ()), (drivers, ())], UNIT_KEY, name="pairs")


def non_female_people_by_state(persons: DataFrame) -> DataFrame:
    """Person rows with a recorded gender other than FEMALE, per driver licence state."""
    return group_count(persons.where(is_recorded_non_female()), ["DRVR_LIC_STATE_ID"], "people")


def top_non_female_state(persons: DataFrame) -> DataFrame:
    """The driver licence state with the most non-female person rows.

    Counts people, not crashes: a person counts even if a female was in the
    same crash.  Ties go to the smaller state, NULL last; no row when nobody
    qualifies.  Result: ``DRVR_LIC_STATE_ID``, ``people``.
    """
    return top_row(non_female_people_by_state(persons), "people", ["DRVR_LIC_STATE_ID"])


def casualty_ranked_makes(units: DataFrame, low: int = 3, high: int = 5) -> DataFrame:
    """Makes whose dense rank by deaths plus injuries lies in ``[low, high]``, ties kept.

    NULL totals rank after every non-null total.  Result: ``VEH_MAKE_ID``,
    ``TOTAL_DEATHS``, ``TOTAL_INJURIES``, ``TOTAL_DEATH_INJURIES_CNT``,
    ``casualty_rank``.
    """
    return rank_band(make_casualty_totals(units), "TOTAL_DEATH_INJURIES_CNT", low, high, "casualty_rank")


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each known body style, the ethnic groups with the most persons on its units.

    Ties are kept.  Styles are compared as exact text.  Result:
    ``VEH_BODY_STYL_ID``, ``PRSN_ETHNICITY_ID``, ``people``.
    """
    return top_per_group(body_style_ethnicity_counts(units, persons), ["VEH_BODY_STYL_ID"], "people")


def alcohol_driver_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIP texts by alcohol-positive persons on cars.

    Counts persons with a positive alcohol result, not crashes with alcohol
    as a contributing factor.  Ties go to the smaller ZIP text.
    Result: ``DRVR_ZIP``, ``people``.
    """
    return top_k(alcohol_positive_zip_counts(units, persons), "people", k, ["DRVR_ZIP"])


def insured_severe_damage_crashes(
    units: DataFrame, charges: DataFrame, damages: DataFrame, min_level: int = 4
) -> DataFrame:
    """Crashes noted as causing no property damage with a badly damaged, insured unit.

    See :func:`insured_severe_damage_units` for the exact rule.
    Result: one row, ``crashes``.
    """
    qualifying = insured_severe_damage_units(units, charges, damages, min_level)
    return count_distinct_values(qualifying, "CRASH_ID", "crashes")


def speeding_makes(
    units: DataFrame,
    charges: DataFrame,
    persons: DataFrame,
    k: int = 5,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Top ``k`` makes by speed charges with licensed persons, among common colours and states.

    Units must have one of the ``colours`` commonest colours and one of the
    ``states`` commonest plate states (states ranked by units, not by
    offences).  Each unit counts once per (speed charge, person with a
    licence class other than UNLICENSED) combination on its unit key.
    Result: ``VEH_MAKE_ID``, ``charges``.
    """
    common = frequent_colour_state_units(units, colours, states)
    counts = fanout_counts(
        [(common, ["VEH_MAKE_ID"]), (speed_charges(charges), []), (licensed_class_persons(persons), [])],
        UNIT_KEY,
        name="charges",
    )
    return top_k(counts, "charges", k, ["VEH_MAKE_ID"])
