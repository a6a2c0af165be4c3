"""Feed operators: project, filter, name zones, clean and unify the two trip feeds.

Each function maps a DataFrame to a DataFrame and adds no action, so a chain
of them stays one plan: projections and filters reach the Parquet scans, and
the zone lookup is joined by broadcast without shuffling trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import (
    DEFAULT_RIDEHAIL,
    DEFAULT_TAXI,
    PAYMENT_LABELS,
    PAYMENT_OTHER,
    RidehailFeed,
    TaxiFeed,
)
from tripmart.functions.numeric import present

UNIFIED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "payment_type",
    "PUBorough",
    "PUZone",
    "DOBorough",
    "DOZone",
    "provider",
)


def project_taxi(taxi: DataFrame, feed: TaxiFeed = DEFAULT_TAXI) -> DataFrame:
    """Keep the eight analysis columns of the taxi feed, rows unchanged."""
    return taxi.select(*feed.analysis_columns)


def filter_licensee(ridehail: DataFrame, feed: RidehailFeed = DEFAULT_RIDEHAIL) -> DataFrame:
    """Keep one licensee's trips (exact text match) and the seven analysis columns."""
    return ridehail.where(F.col(feed.license_column) == F.lit(feed.license_code)).select(*feed.analysis_columns)


def attach_zone_names(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace PULocationID/DOLocationID by PUBorough, PUZone, DOBorough, DOZone.

    `lookup` is the parsed lookup (location_id, Borough, Zone, ...), one row
    per id, already marked for broadcast by the caller when its size allows.
    A missing id gives NULL names and keeps the trip (left join).
    """
    names = lookup.select("location_id", "Borough", "Zone")
    pu = names.select(
        F.col("location_id").alias("_pu_id"), F.col("Borough").alias("PUBorough"), F.col("Zone").alias("PUZone")
    )
    do = names.select(
        F.col("location_id").alias("_do_id"), F.col("Borough").alias("DOBorough"), F.col("Zone").alias("DOZone")
    )
    keep = [c for c in trips.columns if c not in ("PULocationID", "DOLocationID")]
    joined = trips.join(pu, trips["PULocationID"] == pu["_pu_id"], "left").join(
        do, trips["DOLocationID"] == do["_do_id"], "left"
    )
    return joined.select(*keep, "PUBorough", "PUZone", "DOBorough", "DOZone")


def decode_payment(code: F.Column) -> F.Column:
    """Taxi payment code to its label; any other code is 'Other'."""
    mapping = F.create_map(*[F.lit(x) for k, v in PAYMENT_LABELS.items() for x in (k, v)])
    return F.coalesce(F.try_element_at(mapping, code.cast("bigint")), F.lit(PAYMENT_OTHER))


def all_present(df: DataFrame) -> F.Column:
    """No column of df is NULL, and no floating column is NaN."""
    conds = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            conds.append(present(f.name))
        else:
            conds.append(F.col(f.name).isNotNull())
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def valid_taxi(zoned: DataFrame) -> F.Column:
    """No NULL or NaN in any column, passenger_count, trip_distance and fare_amount all > 0, payment_type 1 to 6."""
    return (
        all_present(zoned)
        & (F.col("passenger_count") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & F.col("payment_type").isin(*PAYMENT_LABELS.keys())
    )


def clean_taxi(zoned: DataFrame) -> DataFrame:
    """Drop incomplete or invalid taxi trips and decode the payment type."""
    return zoned.where(valid_taxi(zoned)).withColumn("payment_type", decode_payment(F.col("payment_type")))


def valid_ridehail(zoned: DataFrame, drop_incomplete: bool = True) -> F.Column:
    """trip_miles and base_passenger_fare > 0 and, with drop_incomplete, no NULL or NaN in any column."""
    valid = (F.col("trip_miles") > 0) & (F.col("base_passenger_fare") > 0)
    return all_present(zoned) & valid if drop_incomplete else valid


def clean_ridehail(
    zoned: DataFrame, feed: RidehailFeed = DEFAULT_RIDEHAIL, drop_incomplete: bool = True
) -> DataFrame:
    """Drop incomplete or invalid ride-hail trips and name the licensee.

    The licence code becomes the operator's name (NULL for any other code).
    drop_incomplete=False keeps rows with NULL or NaN values and applies only
    the value rules (NaN compares above 0, so a NaN fare then stays); it
    reproduces earlier published figures that were cleaned that way.
    """
    lic = F.col(feed.license_column)
    named = F.when(lic == F.lit(feed.license_code), F.lit(feed.license_name))
    return zoned.where(valid_ridehail(zoned, drop_incomplete)).withColumn(feed.license_column, named)


def conform_taxi(cleaned: DataFrame, feed: TaxiFeed = DEFAULT_TAXI) -> DataFrame:
    """Cleaned taxi rows in the unified layout: passenger_count dropped, provider added."""
    return cleaned.withColumn("provider", F.lit(feed.provider)).select(*UNIFIED_COLUMNS)


def conform_ridehail(cleaned: DataFrame, feed: RidehailFeed = DEFAULT_RIDEHAIL) -> DataFrame:
    """Cleaned ride-hail rows in the unified layout: renamed, NULL payment type, provider added."""
    renamed = cleaned.withColumnsRenamed(dict(feed.renames))
    return (
        renamed.withColumn("payment_type", F.lit(None).cast("string"))
        .withColumn("provider", F.lit(feed.provider))
        .select(*UNIFIED_COLUMNS)
    )


def unify(taxi_cleaned: DataFrame, ridehail_cleaned: DataFrame) -> DataFrame:
    """UNION ALL of both cleaned feeds under the unified columns."""
    return conform_taxi(taxi_cleaned).unionByName(conform_ridehail(ridehail_cleaned))
