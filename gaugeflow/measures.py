"""Gauge measure definitions and missing-value sentinels."""

from dataclasses import dataclass
from math import inf


@dataclass(frozen=True)
class Measure:
    """A stored quantity, its parameter code in the feeds and its physically possible range."""

    name: str
    parameter_code: str
    lowest: float = -inf
    highest: float = inf


MEASURES = (
    Measure("discharge", "00060", lowest=0),  # ft³/s
    Measure("gage_height", "00065", lowest=0),  # ft
    Measure("stream_elevation", "63160"),  # ft
    Measure("temperature", "00010", lowest=-50, highest=50),  # °C
    Measure("dissolved_oxygen", "00300", lowest=0, highest=50),  # mg/L
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

GAGE_HEIGHT_CODE = "00065"

# Parameter codes for flow (discharge, gage height, elevation) and sediment (concentration, load).
FLOW_CODES = ("00060", "00065", "63160")
SEDIMENT_CODES = ("80154", "80155")

# Missing-value sentinels: NO_DATA in readings from the service, MISSING in daily records.
NO_DATA = -999999.0
MISSING = -999.0

TARGET = "discharge"
SITE_KEY = ("site_code",)
DAY_KEY = ("site_code", "obs_date")
