"""Raw survey schema and the survey protocol constants.

The constants are the defaults of every operator that needs them; pass a
different :class:`SurveyProtocol` to run the same jobs under another protocol.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The eleven raw observation columns, in the standard export order.
RAW_COLUMNS = (
    "Site",
    "Latitude",
    "Longitude",
    "Year",
    "Date",
    "Depth_ft",
    "Transect",
    "Classcode",
    "Amount",
    "Stipes",
    "Distance",
)

RAW_SCHEMA = StructType(
    [
        StructField("Site", StringType()),
        StructField("Latitude", DoubleType()),
        StructField("Longitude", DoubleType()),
        StructField("Year", LongType()),
        StructField("Date", StringType()),
        StructField("Depth_ft", DoubleType()),
        StructField("Transect", LongType()),
        StructField("Classcode", StringType()),
        StructField("Amount", LongType()),
        StructField("Stipes", LongType()),
        StructField("Distance", DoubleType()),
    ]
)

# Raw tables by state code; the state code is the tag every stacked row carries.
STATE_TABLES = {"CA": "algae_ca", "OR": "algae_or", "WA": "algae_wa"}


@dataclass(frozen=True)
class SurveyProtocol:
    """Field protocol and reporting choices shared by the pipelines."""

    # Nominal transect length in metres; effort corrections scale to it.
    full_transect_m: float = 30.0
    # Survey year of the diversity mart.
    diversity_year: int = 2025
    # First year (inclusive) whose exports omit unseen species, so a missing
    # row on a surveyed transect means absence. Earlier years carry Amount 0
    # placeholder rows instead.
    absence_era_start: int = 2018
    # Focal species of the density mart and the amount that marks a plant.
    focal_species: str = "Giant Kelp"
    presence_amount: int = 1
    # Canopy species, whose abundance is measured by stipes.
    canopy_species: tuple = ("Giant Kelp", "Feather Boa Kelp")
    # Taxon recorded without species-level identity; left out of diversity.
    unresolved_taxa: tuple = ("No Blade Kelp",)
    # Size-class codes collapsed to one species.
    recodes: tuple = (
        ("Southern Sea Palm (<30)", "Southern Sea Palm"),
        ("Southern Sea Palm (>30)", "Southern Sea Palm"),
    )
    # California reporting regions: inclusive lower latitude bounds, north first.
    region_breaks: tuple = ((37.83, "Northern"), (34.45, "Central"))
    region_default: str = "Southern"
    # Shortest segment the protocol allows when a transect is cut short.
    minimum_segment_m: float = 5.0


DEFAULT_PROTOCOL = SurveyProtocol()
