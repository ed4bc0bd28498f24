"""Entry points: one function per query, taking ``(spark, extract_dir)``.

Each declares scans of the extract tables it needs under ``extract_dir``
(Parquet by default, see :mod:`roadlens.sources.extract`) and returns the
lazy result DataFrame.  Report jobs also write their report folder: under
``output_dir`` when given, else under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import analyses, approximate, breakdowns, casualties, cleaning, reports, user_events, validation
from roadlens.session import fresh_path
from roadlens.sources.extract import load_extract, read_events, read_table


def _t(spark: SparkSession, extract_dir: str, table: str) -> DataFrame:
    return read_table(spark, extract_dir, table)


def _units(spark, d):
    return _t(spark, d, "crash_units")


def _persons(spark, d):
    return _t(spark, d, "crash_persons")


def _charges(spark, d):
    return _t(spark, d, "crash_charges")


def _damages(spark, d):
    return _t(spark, d, "crash_damages")


# -- the ten analyses --------------------------------------------------------


def male_fatal_crashes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Crashes with a unit of more than two deaths that carries a male person."""
    return analyses.male_fatal_crashes(_units(spark, extract_dir), _persons(spark, extract_dir))


def two_wheeler_count(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit rows whose body style names a motorcycle, in any letter case."""
    return analyses.two_wheeler_count(_units(spark, extract_dir))


def fatal_no_airbag_makes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Top five car makes by killed drivers whose airbag did not deploy, on the driver's own unit."""
    return analyses.fatal_no_airbag_makes(_units(spark, extract_dir), _persons(spark, extract_dir))


def licensed_hit_and_run(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Pairs of a hit-and-run unit and a licensed driver row on it."""
    return analyses.licensed_hit_and_run(_units(spark, extract_dir), _persons(spark, extract_dir))


def top_non_female_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Driver licence state with the most person rows of recorded, non-female gender."""
    return analyses.top_non_female_state(_persons(spark, extract_dir))


def casualty_ranked_makes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Makes in dense ranks three to five by unit deaths plus injuries, ties kept."""
    return analyses.casualty_ranked_makes(_units(spark, extract_dir))


def top_ethnicity_by_body_style(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Leading ethnic groups of each known body style, ties kept."""
    return analyses.top_ethnicity_by_body_style(_units(spark, extract_dir), _persons(spark, extract_dir))


def alcohol_driver_zips(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Top five driver ZIP texts by alcohol-positive persons on cars."""
    return analyses.alcohol_driver_zips(_units(spark, extract_dir), _persons(spark, extract_dir))


def insured_severe_damage_crashes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Crashes noted NO DAMAGE with a severely damaged unit not charged as uninsured."""
    return analyses.insured_severe_damage_crashes(
        _units(spark, extract_dir), _charges(spark, extract_dir), _damages(spark, extract_dir)
    )


def speeding_makes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Top five makes by speed charges with licensed persons, among common colours and plate states."""
    return analyses.speeding_makes(
        _units(spark, extract_dir), _charges(spark, extract_dir), _persons(spark, extract_dir)
    )


# -- approximate versions ----------------------------------------------------


def approx_male_fatal_crashes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sketch estimate of male_fatal_crashes for very large extracts."""
    return approximate.approx_male_fatal_crashes(_units(spark, extract_dir), _persons(spark, extract_dir))


def approx_insured_severe_damage_crashes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sketch estimate of insured_severe_damage_crashes for very large extracts."""
    return approximate.approx_insured_severe_damage_crashes(
        _units(spark, extract_dir), _charges(spark, extract_dir), _damages(spark, extract_dir)
    )


def approx_distinct_vehicles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct VIN texts."""
    return approximate.approx_distinct_vehicles(_units(spark, extract_dir))


def approx_top_makes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The five makes with most unit rows, counted with a frequent-items sketch."""
    return approximate.approx_top_makes(_units(spark, extract_dir))


def approx_person_age_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of recorded person ages."""
    return approximate.approx_person_age_quantiles(_persons(spark, extract_dir))


# -- validation --------------------------------------------------------------


def crash_table_validation(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per table and rule: NULL crash ids, exact repeats, conflicting keys, dangling unit references."""
    return validation.crash_table_validation(load_extract(spark, extract_dir).by_name())


# -- building blocks and breakdowns -----------------------------------------


def top_vehicle_colours(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The ten commonest vehicle colours, NA left out."""
    return breakdowns.top_vehicle_colours(_units(spark, extract_dir))


def top_plate_states(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The 25 commonest plate states, placeholders left out."""
    return breakdowns.top_plate_states(_units(spark, extract_dir))


def frequent_colour_state_units(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit rows of the commonest colours and plate states."""
    return breakdowns.common_colour_state_units(_units(spark, extract_dir))


def unit_damage_levels(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Damage levels read from both damage-scale labels of every unit row."""
    return breakdowns.unit_damage_levels(_units(spark, extract_dir))


def units_without_insurance_charge(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit rows with no NO INSURANCE charge on their unit key."""
    return breakdowns.units_without_insurance_charge(_units(spark, extract_dir), _charges(spark, extract_dir))


def crashes_with_no_damage_note(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Crash ids of units whose crash has a NO DAMAGE property note."""
    return breakdowns.crashes_with_no_damage_note(_units(spark, extract_dir), _damages(spark, extract_dir))


def top_make_per_body_style(spark: SparkSession, extract_dir: str) -> DataFrame:
    """For each body style, the makes with most unit rows, ties kept."""
    return breakdowns.top_make_per_body_style(_units(spark, extract_dir))


def top_charge_texts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The ten most frequent charge texts, numbered one to ten."""
    return breakdowns.top_charge_texts(_charges(spark, extract_dir))


def speed_charge_fanout(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per unit key, the (unit, speed charge, licensed-class person) combinations."""
    return breakdowns.speed_charge_fanout(
        _units(spark, extract_dir), _charges(spark, extract_dir), _persons(spark, extract_dir)
    )


def known_body_style_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit rows per body style, placeholders left out."""
    return breakdowns.known_body_style_counts(_units(spark, extract_dir))


def crash_casualty_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per crash: unit rows, person rows, unit deaths and injuries."""
    return breakdowns.crash_casualty_summary(_units(spark, extract_dir), _persons(spark, extract_dir))


def make_casualty_ranking(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Every make with its deaths, injuries, total and dense rank."""
    return breakdowns.make_casualty_ranking(_units(spark, extract_dir))


def casualty_makes_per_plate_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Within each plate state, makes in the top three casualty ranks."""
    return breakdowns.casualty_makes_per_plate_state(_units(spark, extract_dir))


def licensed_hit_and_run_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Hit-and-run and licensed-driver pairs per driver licence state."""
    return breakdowns.licensed_hit_and_run_by_state(_units(spark, extract_dir), _persons(spark, extract_dir))


def two_wheelers_by_plate_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Motorcycle unit rows per plate state."""
    return breakdowns.two_wheelers_by_plate_state(_units(spark, extract_dir))


def speeding_charges_by_make(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit and speed-charge pairs per make."""
    return breakdowns.speeding_charges_by_make(_units(spark, extract_dir), _charges(spark, extract_dir))


def uninsured_units_by_plate_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit rows charged with lacking insurance, per plate state."""
    return breakdowns.uninsured_units_by_plate_state(_units(spark, extract_dir), _charges(spark, extract_dir))


def severe_damage_units_by_make(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per make: unit rows and those damaged above level four."""
    return breakdowns.severe_damage_units_by_make(_units(spark, extract_dir))


def non_female_people_by_state(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Person rows of recorded, non-female gender per driver licence state."""
    return analyses.non_female_people_by_state(_persons(spark, extract_dir))


def body_style_ethnicity_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Person and unit pairs per known body style and known ethnicity."""
    return analyses.body_style_ethnicity_counts(_units(spark, extract_dir), _persons(spark, extract_dir))


def alcohol_positive_zip_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Alcohol-positive persons on cars per driver ZIP text."""
    return analyses.alcohol_positive_zip_counts(_units(spark, extract_dir), _persons(spark, extract_dir))


def persons_per_unit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Person and charge rows per complete unit key, zeros included."""
    return breakdowns.persons_per_unit(
        _units(spark, extract_dir), _persons(spark, extract_dir), _charges(spark, extract_dir)
    )


def crash_day_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Deaths, injuries, hit-and-run flag and charges of every crash in one row."""
    return breakdowns.crash_day_summary(_units(spark, extract_dir), _charges(spark, extract_dir))


def endorsements_by_licence_class(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Units per licence class and endorsement of their drivers."""
    endorsements = read_table(spark, extract_dir, "driver_endorsements")
    return breakdowns.endorsements_by_licence_class(_persons(spark, extract_dir), endorsements)


def repeat_vehicle_crashes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Plausible VINs seen in two or more crashes."""
    return breakdowns.repeat_vehicle_crashes(_units(spark, extract_dir))


def fatal_units_by_licence_restriction(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Per licence restriction, the units holding it and those with a death."""
    return breakdowns.fatal_units_by_licence_restriction(
        _units(spark, extract_dir), _t(spark, extract_dir, "driver_restrictions")
    )


# -- report jobs -------------------------------------------------------------


def crash_report_job(
    spark: SparkSession,
    extract_dir: str,
    analysis_code: str = "analytics_code_10",
    output_dir: str | None = None,
) -> DataFrame:
    """Run one analysis and replace ``<output_dir>/<analysis_code>`` with its report CSV."""
    tables = reports.extract_tables(spark, extract_dir, analysis_code)
    out = output_dir or fresh_path(spark, "reports")
    return reports.run_report(spark, tables, analysis_code, out)


def male_fatal_crashes_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 1 (labelled count)."""
    return crash_report_job(spark, extract_dir, "analytics_code_1", output_dir)


def two_wheeler_count_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 2 (labelled count)."""
    return crash_report_job(spark, extract_dir, "analytics_code_2", output_dir)


def fatal_no_airbag_makes_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 3 (ranked makes)."""
    return crash_report_job(spark, extract_dir, "analytics_code_3", output_dir)


def licensed_hit_and_run_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 4 (labelled count)."""
    return crash_report_job(spark, extract_dir, "analytics_code_4", output_dir)


def top_non_female_state_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 5 ('state - count')."""
    return crash_report_job(spark, extract_dir, "analytics_code_5", output_dir)


def casualty_ranked_makes_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 6 (ranked makes with sums)."""
    return crash_report_job(spark, extract_dir, "analytics_code_6", output_dir)


def top_ethnicity_by_body_style_report(
    spark: SparkSession, extract_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report of analysis code 7 (style and ethnicity pairs)."""
    return crash_report_job(spark, extract_dir, "analytics_code_7", output_dir)


def alcohol_driver_zips_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 8 (ranked ZIPs)."""
    return crash_report_job(spark, extract_dir, "analytics_code_8", output_dir)


def insured_severe_damage_crashes_report(
    spark: SparkSession, extract_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report of analysis code 9 (labelled count as text)."""
    return crash_report_job(spark, extract_dir, "analytics_code_9", output_dir)


def speeding_makes_report(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Report of analysis code 10 (ranked makes)."""
    return crash_report_job(spark, extract_dir, "analytics_code_10", output_dir)


# -- casualties by circumstance ------------------------------------------------


def contributing_factor_casualties(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Units, deaths and injuries per recorded contributing factor."""
    return casualties.contributing_factor_casualties(_units(spark, extract_dir))


def casualties_by_state_and_make(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Unit casualties by plate state and make, with the totals of each and of all."""
    return casualties.casualties_by_state_and_make(_units(spark, extract_dir))


def fatality_by_restraint_and_airbag(spark: SparkSession, extract_dir: str) -> DataFrame:
    """The share of people killed per restraint use and airbag deployment."""
    return casualties.fatality_by_restraint_and_airbag(_persons(spark, extract_dir))


def unit_person_casualty_mismatches(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Units whose person records show more casualties than the unit record."""
    return casualties.unit_person_casualty_mismatches(_units(spark, extract_dir), _persons(spark, extract_dir))


def linked_crash_groups(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Groups of crashes chained together by shared vehicles."""
    return casualties.linked_crash_groups(_units(spark, extract_dir))


def crash_table_cleaning(spark: SparkSession, extract_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store analysis-ready copies of all tables and return the kept persons."""
    output_dir = output_dir or fresh_path(spark, "cleaned")
    cleaning.clean_tables(load_extract(spark, extract_dir).by_name(), output_dir)
    return cleaning.read_cleaned(spark, output_dir, "crash_persons")


# -- what users did ------------------------------------------------------------


def purchase_last_click(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Every purchase with the user's latest click before it."""
    return user_events.purchase_last_click(read_events(spark, extract_dir))


def user_event_history(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Every event with the pause before it and running totals up to it."""
    return user_events.user_event_history(read_events(spark, extract_dir))
