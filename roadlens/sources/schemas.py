"""Declared schemas of the six crash extract tables.

Column order is the order of the extract files; CSV files are bound to these
schemas by position.  ``CRASH_ID`` is a 64-bit integer, unit, person and
counter columns are 32-bit integers, and everything else, including numbers
and times that arrive as text (age, blood alcohol, ZIP, model year, time of
death), stays text so that leading zeros and placeholders survive.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType


def _schema(columns: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


_INT = IntegerType()
_STR = StringType()
_LONG = LongType()

# Injury and death counters shared by units and persons, in file order.
COUNTER_COLUMNS = [
    "INCAP_INJRY_CNT",
    "NONINCAP_INJRY_CNT",
    "POSS_INJRY_CNT",
    "NON_INJRY_CNT",
    "UNKN_INJRY_CNT",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
]

UNITS = _schema(
    [("CRASH_ID", _LONG), ("UNIT_NBR", _INT)]
    + [
        (name, _STR)
        for name in [
            "UNIT_DESC_ID",
            "VEH_PARKED_FL",
            "VEH_HNR_FL",
            "VEH_LIC_STATE_ID",
            "VIN",
            "VEH_MOD_YEAR",
            "VEH_COLOR_ID",
            "VEH_MAKE_ID",
            "VEH_MOD_ID",
            "VEH_BODY_STYL_ID",
            "EMER_RESPNDR_FL",
            "OWNR_ZIP",
            "FIN_RESP_PROOF_ID",
            "FIN_RESP_TYPE_ID",
            "VEH_DMAG_AREA_1_ID",
            "VEH_DMAG_SCL_1_ID",
            "FORCE_DIR_1_ID",
            "VEH_DMAG_AREA_2_ID",
            "VEH_DMAG_SCL_2_ID",
            "FORCE_DIR_2_ID",
            "VEH_INVENTORIED_FL",
            "VEH_TRANSP_NAME",
            "VEH_TRANSP_DEST",
            "CONTRIB_FACTR_1_ID",
            "CONTRIB_FACTR_2_ID",
            "CONTRIB_FACTR_P1_ID",
            "VEH_TRVL_DIR_ID",
            "FIRST_HARM_EVT_INV_ID",
        ]
    ]
    + [(name, _INT) for name in COUNTER_COLUMNS]
)

PERSONS = _schema(
    [("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("PRSN_NBR", _INT)]
    + [
        (name, _STR)
        for name in [
            "PRSN_TYPE_ID",
            "PRSN_OCCPNT_POS_ID",
            "PRSN_INJRY_SEV_ID",
            "PRSN_AGE",
            "PRSN_ETHNICITY_ID",
            "PRSN_GNDR_ID",
            "PRSN_EJCT_ID",
            "PRSN_REST_ID",
            "PRSN_AIRBAG_ID",
            "PRSN_HELMET_ID",
            "PRSN_SOL_FL",
            "PRSN_ALC_SPEC_TYPE_ID",
            "PRSN_ALC_RSLT_ID",
            "PRSN_BAC_TEST_RSLT",
            "PRSN_DRG_SPEC_TYPE_ID",
            "PRSN_DRG_RSLT_ID",
            "DRVR_DRG_CAT_1_ID",
            "PRSN_DEATH_TIME",
        ]
    ]
    + [(name, _INT) for name in COUNTER_COLUMNS]
    + [(name, _STR) for name in ["DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP"]]
)

CHARGES = _schema(
    [
        ("CRASH_ID", _LONG),
        ("UNIT_NBR", _INT),
        ("PRSN_NBR", _STR),
        ("CHARGE", _STR),
        ("CITATION_NBR", _STR),
    ]
)

DAMAGES = _schema([("CRASH_ID", _LONG), ("DAMAGED_PROPERTY", _STR)])

ENDORSEMENTS = _schema([("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("DRVR_LIC_ENDORS_ID", _STR)])

RESTRICTIONS = _schema([("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("DRVR_LIC_RESTRIC_ID", _STR)])

# Table name -> declared schema.  The names are also the extract's file stems.
TABLE_SCHEMAS: dict[str, StructType] = {
    "crash_units": UNITS,
    "crash_persons": PERSONS,
    "crash_charges": CHARGES,
    "crash_damages": DAMAGES,
    "driver_endorsements": ENDORSEMENTS,
    "driver_restrictions": RESTRICTIONS,
}

# Tables whose CRASH_ID is declared non-null.
NON_NULL_CRASH_ID_TABLES = ("crash_units", "crash_persons")

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# What users of the published reports did on the site; no part of a crash extract.
EVENTS = _schema(
    [
        ("event_id", _LONG),
        ("ts", TimestampNTZType()),
        ("user_id", _LONG),
        ("event_type", _STR),
        ("value", DoubleType()),
        ("props", _STR),
    ]
)
