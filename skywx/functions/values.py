"""Column expressions for cleaning and classifying scalar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywx.rules import HIGH_WIND_KMH, MODERATE_WIND_KMH, UNSET_CALL_SIGN

WIND_CLASSES = ("light", "moderate", "high")

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def call_sign() -> Column:
    """Return the trimmed ``flight`` value, or null if it is missing, blank or the ``UNSET_CALL_SIGN`` placeholder."""
    trimmed = F.trim("flight")
    return F.when(~trimmed.isin("", UNSET_CALL_SIGN), trimmed).alias("call_sign")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a plain cast, values such as ``NaN`` and ``1d`` yield null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def wind_class(wind_kmh: Column) -> Column:
    """Bucket a wind speed into one of ``WIND_CLASSES``, preserving nulls."""
    light, moderate, high = WIND_CLASSES
    return (
        F.when(wind_kmh < MODERATE_WIND_KMH, light)
        .when(wind_kmh < HIGH_WIND_KMH, moderate)
        .when(wind_kmh >= HIGH_WIND_KMH, high)
    )


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point cancellation error."""
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)
