"""Domain predicates over crash columns, and the placeholder lists they use.

Matching is exact and case-sensitive unless stated; ``NA`` is text, not NULL.
A ``!=`` or ``NOT IN`` test drops NULLs as well, which is what every
exclusion below wants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body styles that make a unit a car.
CAR_BODY_STYLES = ["PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR"]

# Body-style placeholders (exact values); styles starting with OTHER are placeholders too.
BODY_STYLE_PLACEHOLDERS = ["NA", "UNKNOWN", "NOT REPORTED"]
BODY_STYLE_PLACEHOLDER_PREFIX = "OTHER"

# Ethnicity placeholders.
ETHNICITY_PLACEHOLDERS = ["NA", "UNKNOWN", "OTHER"]

# Vehicle colour placeholder.
COLOUR_PLACEHOLDERS = ["NA"]

# Licence-plate state placeholders.
PLATE_STATE_PLACEHOLDERS = ["NA", "Unknown", "Other", "UN"]

# Driver licence types that count as a valid licence (note the full stop).
LICENSED_DRIVER_TYPES = ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."]

# Text marking a body style as a two-wheeler, matched on the upper-cased style.
TWO_WHEELER_MARK = "MOTORCYCLE"


def key_not_null(*cols: str) -> Column:
    """All named key columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_car(style: str = "VEH_BODY_STYL_ID") -> Column:
    return F.col(style).isin(CAR_BODY_STYLES)


def is_two_wheeler(style: str = "VEH_BODY_STYL_ID") -> Column:
    """Upper-cased style contains MOTORCYCLE; police motorcycles count."""
    return F.coalesce(F.upper(F.col(style)).contains(TWO_WHEELER_MARK), F.lit(False))


def is_known_body_style(style: str = "VEH_BODY_STYL_ID") -> Column:
    c = F.col(style)
    return c.isNotNull() & ~c.isin(BODY_STYLE_PLACEHOLDERS) & ~c.startswith(BODY_STYLE_PLACEHOLDER_PREFIX)


def is_known_ethnicity(ethnicity: str = "PRSN_ETHNICITY_ID") -> Column:
    c = F.col(ethnicity)
    return c.isNotNull() & ~c.isin(ETHNICITY_PLACEHOLDERS)


def is_recorded_non_female(gender: str = "PRSN_GNDR_ID") -> Column:
    """Gender recorded (not NULL) and not exactly FEMALE."""
    return F.col(gender).isNotNull() & (F.col(gender) != "FEMALE")


def is_licensed_driver() -> Column:
    """A person row of a driver holding a valid licence type."""
    return (F.col("PRSN_TYPE_ID") == "DRIVER") & F.col("DRVR_LIC_TYPE_ID").isin(LICENSED_DRIVER_TYPES)


def is_killed_driver_without_airbag() -> Column:
    """A driver whose own death count is positive and whose airbag did not deploy."""
    return (
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("DEATH_CNT") > 0)
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )


def is_licensed_class(cls: str = "DRVR_LIC_CLS_ID") -> Column:
    """Licence class recorded and not UNLICENSED."""
    return F.col(cls).isNotNull() & (F.col(cls) != "UNLICENSED")


# Characters a vehicle identification number is written with (I, O and Q are never used).
VIN_PATTERN = "^[A-HJ-NPR-Z0-9]{17}$"


def is_plausible_vin(vin: str = "VIN") -> Column:
    """17 VIN characters, not one character repeated (placeholders like 'XXXXXXXXXXXXXXXXX' fail)."""
    c = F.col(vin)
    repeated_one_char = F.replace(c, F.substring(c, 1, 1), F.lit("")) == ""
    return F.coalesce(c.rlike(VIN_PATTERN) & ~repeated_one_char, F.lit(False))
