"""Feed and study-area settings.

Everything a run can vary lives here as frozen dataclasses, so another feed,
another borough or another year is configuration rather than code. The
defaults describe the Manhattan taxi-versus-ride-hail study of 2023.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Taxi payment codes and their labels, as published in the trip-record data dictionary.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
PAYMENT_OTHER = "Other"

# Ride-hail licence codes of the four high-volume operators, and the one the study keeps.
RIDEHAIL_LICENSES: tuple[str, ...] = ("HV0002", "HV0003", "HV0004", "HV0005")
STUDY_LICENSE = "HV0003"
STUDY_LICENSE_NAME = "Uber"

# Zones of the borough left out of the study: islands with almost no street traffic.
EXCLUDED_ZONES: tuple[str, ...] = (
    "Governor's Island/Ellis Island/Liberty Island",
    "Randalls Island",
    "Roosevelt Island",
)

# Latitude bands of the borough, south to north: upper limit (exclusive) and region name.
LATITUDE_BANDS: tuple[tuple[float, str], ...] = (
    (40.736823, "Lower Manhattan"),
    (40.801169, "Midtown Manhattan"),
    (40.876994, "Upper Manhattan"),
)
UNKNOWN_REGION = "Unknown"

# Zones whose region is fixed by hand, whatever their centroid latitude.
REGION_OVERRIDES: dict[str, str] = {
    "Manhattan Valley": "Upper Manhattan",
    "East Harlem South": "Upper Manhattan",
}

# Zone-level service areas that count as airports.
AIRPORT_SERVICE_ZONES: tuple[str, ...] = ("Airports", "EWR")


@dataclass(frozen=True)
class LambertConformalConic:
    """A two-standard-parallel Lambert conformal conic grid on an ellipsoid.

    Defaults: the New York Long Island state-plane grid on GRS80, in US survey feet.
    """

    semi_major_m: float = 6378137.0
    inverse_flattening: float = 298.257222101
    standard_parallel_1: float = 41.0 + 2.0 / 60.0
    standard_parallel_2: float = 40.0 + 40.0 / 60.0
    origin_latitude: float = 40.0 + 10.0 / 60.0
    central_meridian: float = -74.0
    false_easting_m: float = 300000.0
    false_northing_m: float = 0.0
    unit_m: float = 1200.0 / 3937.0


@dataclass(frozen=True)
class TaxiFeed:
    """Column names and validity rules of the street-hail taxi feed."""

    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    analysis_columns: tuple[str, ...] = (
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "payment_type",
        "PULocationID",
        "DOLocationID",
    )
    provider: str = "taxi"


@dataclass(frozen=True)
class RidehailFeed:
    """Column names and renames of the app ride-hail feed."""

    pickup: str = "pickup_datetime"
    dropoff: str = "dropoff_datetime"
    license_column: str = "hvfhs_license_num"
    license_code: str = STUDY_LICENSE
    license_name: str = STUDY_LICENSE_NAME
    analysis_columns: tuple[str, ...] = (
        "hvfhs_license_num",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_miles",
        "base_passenger_fare",
        "PULocationID",
        "DOLocationID",
    )
    # Ride-hail names mapped onto the taxi names of the unified table.
    renames: tuple[tuple[str, str], ...] = (
        ("pickup_datetime", "tpep_pickup_datetime"),
        ("dropoff_datetime", "tpep_dropoff_datetime"),
        ("trip_miles", "trip_distance"),
        ("base_passenger_fare", "fare_amount"),
    )
    provider: str = "uber"


@dataclass(frozen=True)
class StudyArea:
    """Where and when the study looks: year, borough, bands and exclusions."""

    year: int = 2023
    borough: str = "Manhattan"
    bands: tuple[tuple[float, str], ...] = LATITUDE_BANDS
    unknown_region: str = UNKNOWN_REGION
    overrides: tuple[tuple[str, str], ...] = tuple(REGION_OVERRIDES.items())
    excluded_zones: tuple[str, ...] = EXCLUDED_ZONES
    grid: LambertConformalConic = field(default_factory=LambertConformalConic)

    @property
    def year_start(self) -> str:
        return f"{self.year:04d}-01-01 00:00:00"

    @property
    def year_end(self) -> str:
        return f"{self.year + 1:04d}-01-01 00:00:00"


DEFAULT_TAXI = TaxiFeed()
DEFAULT_RIDEHAIL = RidehailFeed()
DEFAULT_STUDY = StudyArea()
