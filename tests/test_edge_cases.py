"""Boundary, tie, NULL and fan-out cases of the analyses, on hand-written rows."""

from __future__ import annotations

from roadlens.plans import analyses, breakdowns
from tests.rows import CAR, charges, damages, person, persons, unit, units


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_male_fatal_reads_the_units_own_deaths(spark):
    u = units(spark, unit(1, 1, DEATH_CNT=3))
    p = persons(spark, person(1, 1, PRSN_GNDR_ID="MALE", DEATH_CNT=0))
    assert one(analyses.male_fatal_crashes(u, p)) == 1


def test_male_fatal_does_not_add_up_units(spark):
    u = units(spark, *[unit(1, n, DEATH_CNT=1) for n in (1, 2, 3)])
    p = persons(spark, *[person(1, n, PRSN_GNDR_ID="MALE", DEATH_CNT=1) for n in (1, 2, 3)])
    assert one(analyses.male_fatal_crashes(u, p)) == 0


def test_male_fatal_boundary_and_case(spark):
    u = units(spark, unit(1, 1, DEATH_CNT=2), unit(2, 1, DEATH_CNT=5), unit(3, 1, DEATH_CNT=None))
    p = persons(
        spark,
        person(1, 1, PRSN_GNDR_ID="MALE"),
        person(2, 1, PRSN_GNDR_ID="male"),
        person(3, 1, PRSN_GNDR_ID="MALE"),
    )
    assert one(analyses.male_fatal_crashes(u, p)) == 0


def test_male_fatal_counts_a_crash_once(spark):
    u = units(spark, unit(1, 1, DEATH_CNT=3), unit(1, 2, DEATH_CNT=4), unit(1, 2, DEATH_CNT=4))
    p = persons(spark, person(1, 1, PRSN_GNDR_ID="MALE"), person(1, 2, PRSN_GNDR_ID="MALE"))
    assert one(analyses.male_fatal_crashes(u, p)) == 1


def test_two_wheeler_case_and_substring(spark):
    u = units(
        spark,
        unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE"),
        unit(1, 2, VEH_BODY_STYL_ID="Police Motorcycle"),
        unit(1, 3, VEH_BODY_STYL_ID="VAN"),
        unit(1, 4, VEH_BODY_STYL_ID=None),
        unit(1, 4, VEH_BODY_STYL_ID="MOTORCYCLE "),
    )
    assert one(analyses.two_wheeler_count(u)) == 3


def test_fatal_no_airbag_counts_only_the_drivers_own_car(spark):
    u = units(
        spark,
        unit(1, 1, VEH_BODY_STYL_ID="PICKUP", VEH_MAKE_ID="A"),
        unit(1, 2, VEH_BODY_STYL_ID=CAR, VEH_MAKE_ID="B"),
    )
    p = persons(spark, person(1, 1, PRSN_TYPE_ID="DRIVER", DEATH_CNT=1, PRSN_AIRBAG_ID="NOT DEPLOYED"))
    assert analyses.fatal_no_airbag_makes(u, p).collect() == []


def test_fatal_no_airbag_tie_goes_to_smaller_make_null_last(spark):
    killed = dict(PRSN_TYPE_ID="DRIVER", DEATH_CNT=1, PRSN_AIRBAG_ID="NOT DEPLOYED")
    makes = ["F", "E", None, "D", "C", "B", "A"]
    u = units(spark, *[unit(i, 1, VEH_BODY_STYL_ID=CAR, VEH_MAKE_ID=m) for i, m in enumerate(makes)])
    p = persons(spark, *[person(i, 1, **killed) for i in range(len(makes))])
    got = [(r.VEH_MAKE_ID, r.total_crashes) for r in analyses.fatal_no_airbag_makes(u, p).collect()]
    assert sorted(got) == [("A", 1), ("B", 1), ("C", 1), ("D", 1), ("E", 1)]


def test_licensed_hit_and_run_counts_pairs(spark):
    u = units(spark, unit(1, 1, VEH_HNR_FL="Y"))
    p = persons(
        spark,
        person(1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
        person(1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC."),
        person(1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC"),
    )
    assert one(analyses.licensed_hit_and_run(u, p)) == 2


def test_null_unit_number_never_matches(spark):
    u = units(spark, unit(1, None, VEH_HNR_FL="Y"))
    p = persons(spark, person(1, None, PRSN_TYPE_ID="DRIVER", DRVR_LIC_TYPE_ID="DRIVER LICENSE"))
    assert one(analyses.licensed_hit_and_run(u, p)) == 0


def test_top_non_female_state_counts_people(spark):
    p = persons(
        spark,
        *[
            person(1, 1, PRSN_GNDR_ID=g, DRVR_LIC_STATE_ID="Ohio")
            for g in ("MALE", "UNKNOWN", "FEMALE", None)
        ],
    )
    rows = analyses.top_non_female_state(p).collect()
    assert [(r.DRVR_LIC_STATE_ID, r.people) for r in rows] == [("Ohio", 2)]


def test_top_non_female_state_empty(spark):
    p = persons(spark, person(1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Ohio"))
    assert analyses.top_non_female_state(p).collect() == []


def test_casualty_band_keeps_ties(spark):
    totals = {"A": 9, "B": 9, "C": 8, "D": 7, "E": 7, "F": 6, "G": 5, "H": 4}
    u = units(spark, *[unit(i, 1, VEH_MAKE_ID=m, DEATH_CNT=0, TOT_INJRY_CNT=t) for i, (m, t) in enumerate(totals.items())])
    got = sorted((r.VEH_MAKE_ID, r.casualty_rank) for r in analyses.casualty_ranked_makes(u).collect())
    assert got == [("D", 3), ("E", 3), ("F", 4), ("G", 5)]


def test_casualty_null_sum_ranks_last(spark):
    u = units(
        spark,
        unit(1, 1, VEH_MAKE_ID="A", DEATH_CNT=1, TOT_INJRY_CNT=10),
        unit(2, 1, VEH_MAKE_ID="B", DEATH_CNT=1, TOT_INJRY_CNT=5),
        unit(3, 1, VEH_MAKE_ID="N", DEATH_CNT=None, TOT_INJRY_CNT=50),
    )
    got = {r.VEH_MAKE_ID: r for r in analyses.casualty_ranked_makes(u).collect()}
    assert set(got) == {"N"}
    assert got["N"].TOTAL_DEATHS is None and got["N"].TOTAL_INJURIES == 50
    assert got["N"].TOTAL_DEATH_INJURIES_CNT is None and got["N"].casualty_rank == 3


def test_top_ethnicity_keeps_ties(spark):
    u = units(spark, unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(1, 2, VEH_BODY_STYL_ID="VAN"))
    p = persons(
        spark,
        person(1, 1, PRSN_ETHNICITY_ID="WHITE"),
        person(1, 2, PRSN_ETHNICITY_ID="ASIAN"),
        person(1, 2, PRSN_ETHNICITY_ID="UNKNOWN"),
    )
    got = sorted((r.PRSN_ETHNICITY_ID, r.people) for r in analyses.top_ethnicity_by_body_style(u, p).collect())
    assert got == [("ASIAN", 1), ("WHITE", 1)]


def test_top_ethnicity_drops_placeholder_styles(spark):
    styles = ["NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)", None, "Motorcycle", "MOTORCYCLE"]
    u = units(spark, *[unit(1, i, VEH_BODY_STYL_ID=s) for i, s in enumerate(styles)])
    p = persons(spark, *[person(1, i, PRSN_ETHNICITY_ID="BLACK") for i in range(len(styles))])
    got = sorted(r.VEH_BODY_STYL_ID for r in analyses.top_ethnicity_by_body_style(u, p).collect())
    assert got == ["MOTORCYCLE", "Motorcycle"]


def test_alcohol_zips_are_text(spark):
    u = units(spark, *[unit(1, i, VEH_BODY_STYL_ID=CAR) for i in range(5)])
    p = persons(
        spark,
        person(1, 0, DRVR_ZIP="07001", PRSN_ALC_RSLT_ID="Positive"),
        person(1, 1, DRVR_ZIP="NA", PRSN_ALC_RSLT_ID="Positive"),
        person(1, 2, DRVR_ZIP=None, PRSN_ALC_RSLT_ID="Positive"),
        person(1, 3, DRVR_ZIP="07001", PRSN_ALC_RSLT_ID="POSITIVE"),
        person(1, 4, DRVR_ZIP=" 7001", PRSN_ALC_RSLT_ID="Positive"),
    )
    got = sorted((r.DRVR_ZIP, r.people) for r in analyses.alcohol_driver_zips(u, p).collect())
    assert got == [(" 7001", 1), ("07001", 1), ("NA", 1)]


def test_severe_damage_needs_a_damages_row(spark):
    u = units(spark, unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 6"))
    c = charges(spark, {"CRASH_ID": 9, "UNIT_NBR": 9, "CHARGE": "SPEEDING"})
    d = damages(spark, {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NO DAMAGE"})
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 0


def test_severe_damage_one_note_suffices(spark):
    u = units(spark, unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 6"))
    c = charges(spark, {"CRASH_ID": 9, "UNIT_NBR": 9, "CHARGE": "SPEEDING"})
    d = damages(spark, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NO DAMAGE"}, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "GUARDRAIL"})
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 1


def test_severe_damage_insurance_is_per_unit(spark):
    u = units(spark, unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 6"), unit(1, 2, VEH_DMAG_SCL_1_ID="DAMAGED 6"))
    c = charges(spark, {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "NO INSURANCE"})
    d = damages(spark, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE, NO DAMAGE"})
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 1


def test_severe_damage_labels_without_digits(spark):
    u = units(spark, unit(1, 1, VEH_DMAG_SCL_1_ID="NA", VEH_DMAG_SCL_2_ID="DAMAGED 5"))
    c = charges(spark, {"CRASH_ID": 9, "UNIT_NBR": 9, "CHARGE": None})
    d = damages(spark, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NO DAMAGE"})
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 1


def test_severe_damage_boundary(spark):
    u = units(spark, unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 4", VEH_DMAG_SCL_2_ID=None))
    c = charges(spark, {"CRASH_ID": 9, "UNIT_NBR": 9, "CHARGE": None})
    d = damages(spark, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NO DAMAGE"})
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 0


def test_severe_damage_case_sensitive_texts(spark):
    u = units(spark, unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 7 HIGHEST"), unit(2, 1, VEH_DMAG_SCL_1_ID="DAMAGED 7 HIGHEST"))
    c = charges(spark, {"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "NO LIABILITY INSURANCE"})
    d = damages(spark, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "no damage"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NO DAMAGE TO FENCE"})
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 1


def test_speeding_fan_out_multiplies(spark):
    colour_state = dict(VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="TX")
    u = units(
        spark,
        unit(1, 1, VEH_MAKE_ID="X", **colour_state),
        unit(2, 1, VEH_MAKE_ID="Y", **colour_state),
        unit(3, 1, VEH_MAKE_ID="Y", **colour_state),
        unit(4, 1, VEH_MAKE_ID="Y", **colour_state),
    )
    c = charges(
        spark,
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "UNSAFE SPEED"},
        *[{"CRASH_ID": i, "UNIT_NBR": 1, "CHARGE": "FAILED TO CONTROL SPEED"} for i in (2, 3, 4)],
    )
    p = persons(
        spark,
        person(1, 1, DRVR_LIC_CLS_ID="CLASS C"),
        person(1, 1, DRVR_LIC_CLS_ID="CLASS A"),
        person(1, 1, DRVR_LIC_CLS_ID="UNLICENSED"),
        *[person(i, 1, DRVR_LIC_CLS_ID="CLASS C") for i in (2, 3, 4)],
    )
    got = [(r.VEH_MAKE_ID, r.charges) for r in analyses.speeding_makes(u, c, p).collect()]
    assert sorted(got) == [("X", 4), ("Y", 3)]


def test_speeding_lists_rank_over_all_units(spark):
    # BLK and RED tie on five units and BLK wins the tie; over all units TX (6) outranks OK (4),
    # although among BLK units OK would lead.
    rows = [unit(i, 1, VEH_MAKE_ID="M", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="OK") for i in range(4)]
    rows += [unit(10 + i, 1, VEH_MAKE_ID="M", VEH_COLOR_ID="RED", VEH_LIC_STATE_ID="TX") for i in range(5)]
    rows += [unit(20, 1, VEH_MAKE_ID="M", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="TX")]
    u = units(spark, *rows)
    kept = analyses.frequent_colour_state_units(u, colours=1, states=1)
    assert sorted(r.CRASH_ID for r in kept.collect()) == [20]


def test_units_without_insurance_keep_null_keys_and_multiplicity(spark):
    u = units(spark, unit(1, None), unit(1, 1), unit(1, 1), unit(2, 1))
    c = charges(
        spark,
        {"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "NO INSURANCE"},
        {"CRASH_ID": 1, "UNIT_NBR": None, "CHARGE": "NO INSURANCE"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": None},
    )
    def key(r):
        return (r[0], r[1] is None, r[1] or 0)

    got = sorted((tuple(r) for r in breakdowns.units_without_insurance_charge(u, c).collect()), key=key)
    assert got == [(1, 1), (1, 1), (1, None)]


def test_unit_damage_levels(spark):
    u = units(
        spark,
        unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 7 HIGHEST", VEH_DMAG_SCL_2_ID="INVALID VALUE"),
        unit(1, 2, VEH_DMAG_SCL_1_ID="DAMAGED 1 MINIMUM", VEH_DMAG_SCL_2_ID=None),
        unit(1, 3, VEH_DMAG_SCL_1_ID="NO DAMAGE", VEH_DMAG_SCL_2_ID="12 and 3"),
    )
    got = {r.UNIT_NBR: tuple(r) for r in breakdowns.unit_damage_levels(u).collect()}
    assert got == {1: (1, 1, 7, None, True), 2: (1, 2, 1, None, False), 3: (1, 3, None, 12, True)}


def test_persons_per_unit_counts_zeros(spark):
    u = units(spark, unit(1, 1), unit(1, 1), unit(1, 2), unit(1, None))
    p = persons(spark, person(1, 1), person(1, 1), person(5, 5))
    c = charges(spark, {"CRASH_ID": 1, "UNIT_NBR": 2, "CHARGE": "X"})
    got = sorted(tuple(r) for r in breakdowns.persons_per_unit(u, p, c).collect())
    assert got == [(1, 1, 2, 0), (1, 2, 0, 1)]


def test_empty_tables(spark):
    u, p = units(spark), persons(spark)
    c, d = charges(spark), damages(spark)
    assert one(analyses.male_fatal_crashes(u, p)) == 0
    assert one(analyses.two_wheeler_count(u)) == 0
    assert one(analyses.licensed_hit_and_run(u, p)) == 0
    assert one(analyses.insured_severe_damage_crashes(u, c, d)) == 0
    for df in [
        analyses.fatal_no_airbag_makes(u, p),
        analyses.top_non_female_state(p),
        analyses.casualty_ranked_makes(u),
        analyses.top_ethnicity_by_body_style(u, p),
        analyses.alcohol_driver_zips(u, p),
        analyses.speeding_makes(u, c, p),
    ]:
        assert df.collect() == []


def test_repeat_vehicles_skip_placeholder_vins(spark):
    # Made-up VINs: one real-looking VIN in two crashes, placeholders and a VIN with a forbidden letter.
    rows = [
        unit(1, 1, VIN="1HGCM82633A004352"),
        unit(2, 1, VIN="1HGCM82633A004352"),
        unit(2, 1, VIN="1HGCM82633A004352"),
        unit(3, 1, VIN="XXXXXXXXXXXXXXXXX"),
        unit(4, 1, VIN="XXXXXXXXXXXXXXXXX"),
        unit(5, 1, VIN="NA"),
        unit(6, 1, VIN="NA"),
        unit(7, 1, VIN=None),
        unit(8, 1, VIN=None),
        unit(9, 1, VIN="1HGCM82633A00435I"),
        unit(10, 1, VIN="1HGCM82633A00435I"),
        unit(11, 1, VIN="2T1BR32E54C123456"),
    ]
    got = [tuple(r) for r in breakdowns.repeat_vehicle_crashes(units(spark, *rows)).collect()]
    assert got == [("1HGCM82633A004352", 2, 3)]


def test_fatal_units_by_licence_restriction(spark):
    from roadlens.sources.schemas import RESTRICTIONS

    u = units(spark, unit(1, 1, DEATH_CNT=1), unit(1, 1, DEATH_CNT=0), unit(2, 1, DEATH_CNT=0))
    r = spark.createDataFrame(
        [
            (1, 1, "WITH CORRECTIVE LENSES"),
            (1, 1, "WITH CORRECTIVE LENSES"),
            (2, 1, "WITH CORRECTIVE LENSES"),
            (3, 1, "NONE"),
            (1, None, "NONE"),
        ],
        RESTRICTIONS,
    )
    got = sorted(tuple(x) for x in breakdowns.fatal_units_by_licence_restriction(u, r).collect())
    assert got == [("NONE", 1, 0), ("WITH CORRECTIVE LENSES", 2, 1)]


def test_table_validation_counts(spark):
    from roadlens.plans.validation import crash_table_validation
    from roadlens.sources.schemas import ENDORSEMENTS, RESTRICTIONS

    u = units(
        spark,
        unit(1, 1, VEH_MAKE_ID="A"),
        unit(1, 1, VEH_MAKE_ID="A"),
        unit(1, 1, VEH_MAKE_ID="A"),
        unit(1, 2, VEH_MAKE_ID="A"),
        unit(1, 2, VEH_MAKE_ID="B"),
        unit(1, None, VEH_MAKE_ID="A"),
        unit(1, None, VEH_MAKE_ID="B"),
        unit(None, 3, VEH_MAKE_ID=None),
        unit(None, 3, VEH_MAKE_ID=None),
    )
    p = persons(
        spark,
        {**person(1, 1), "PRSN_NBR": 1, "PRSN_GNDR_ID": "MALE"},
        {**person(1, 1), "PRSN_NBR": 1, "PRSN_GNDR_ID": "FEMALE"},
        {**person(1, 1), "PRSN_NBR": None, "PRSN_GNDR_ID": "MALE"},
        {**person(1, 1), "PRSN_NBR": None, "PRSN_GNDR_ID": "FEMALE"},
        {**person(9, 9), "PRSN_NBR": 1},
    )
    c = charges(spark, {"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "X"}, {"CRASH_ID": 1, "UNIT_NBR": 7, "CHARGE": "X"})
    d = damages(spark, {"CRASH_ID": None, "DAMAGED_PROPERTY": None}, {"CRASH_ID": None, "DAMAGED_PROPERTY": None})
    e = spark.createDataFrame([(1, 1, "NONE"), (1, None, "NONE")], ENDORSEMENTS)
    r = spark.createDataFrame([(2, 1, "NONE")], RESTRICTIONS)
    tables = {
        "crash_units": u,
        "crash_persons": p,
        "crash_charges": c,
        "crash_damages": d,
        "driver_endorsements": e,
        "driver_restrictions": r,
    }
    got = {(row.table_name, row.rule): row.rows for row in crash_table_validation(tables).collect()}
    assert len(got) == 18
    assert got[("crash_units", "null_crash_id")] == 2
    assert got[("crash_units", "repeated_row")] == 3
    assert got[("crash_units", "conflicting_key")] == 1
    assert got[("crash_persons", "conflicting_key")] == 1
    assert got[("crash_persons", "missing_unit")] == 1
    assert got[("crash_charges", "missing_unit")] == 1
    assert got[("crash_damages", "null_crash_id")] == 2
    assert got[("crash_damages", "repeated_row")] == 1
    assert got[("driver_endorsements", "missing_unit")] == 0
    assert got[("driver_restrictions", "missing_unit")] == 1
