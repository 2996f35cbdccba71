"""Body measurements. Player records store weight in pounds and height in centimetres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight conversion factor and the bounds of the optimal BMI range.
POUNDS_PER_KILOGRAM = 2.205
OPTIMAL_BMI_LOW = 18.5
OPTIMAL_BMI_HIGH = 24.9

# Heights outside this range use a different unit or are placeholders for an unknown height.
PLAUSIBLE_HEIGHT_RANGE_CM = (140, 220)


def pounds_to_kilograms(pounds: Column) -> Column:
    return pounds / POUNDS_PER_KILOGRAM


def centimetres_to_metres(centimetres: Column) -> Column:
    return centimetres / 100


def body_mass_index(weight_lb: Column, height_cm: Column) -> Column:
    """Return the unrounded BMI in kg/m^2, or null if either input is null or the height is 0."""
    return F.try_divide(
        pounds_to_kilograms(weight_lb),
        centimetres_to_metres(height_cm) * height_cm / 100,
    )
