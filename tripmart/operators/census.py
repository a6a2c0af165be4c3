"""Roll tract-level census figures up to regions.

Both measures are exact quotients of decimal sums, rounded to the nearest
integer with ties to even, so the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import exact, half_even_quotient


def region_census(subregions: DataFrame, by: str = "region") -> DataFrame:
    """(PURegion, aprox_property_value, population_density), one row per region text.

    aprox_property_value: population-weighted mean of the tract medians over
    tracts with both values; population_density: total population over total
    area over tracts with both values. NULL when the divisor is 0 or no tract
    qualifies. Repeated rows count each time.
    """
    value = F.col("median_property_value").cast("decimal(38,0)")
    pop = F.col("population").cast("decimal(38,0)")
    area = exact("area")
    value_ok = value.isNotNull() & pop.isNotNull()
    area_ok = pop.isNotNull() & area.isNotNull()
    sums = subregions.groupBy(F.col(by).alias("PURegion")).agg(
        F.sum(F.when(value_ok, value * pop)).alias("_vp"),
        F.sum(F.when(value_ok, pop)).alias("_p_value"),
        F.sum(F.when(area_ok, pop)).alias("_p_area"),
        F.sum(F.when(area_ok, area)).alias("_a"),
    )
    return sums.select(
        "PURegion",
        half_even_quotient(F.col("_vp"), F.col("_p_value")).cast("int").alias("aprox_property_value"),
        half_even_quotient(F.col("_p_area"), F.col("_a")).cast("int").alias("population_density"),
    )
