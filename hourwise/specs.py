"""Feed and KPI specifications.

A ``FeedSpec`` says what one feed's documents hold: the file-name prefix that
carries the version stamp, the hourly measures with their element types and
the units struct.  Operators are written once against a spec and applied to
both feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Header scalars every document carries, in stored order.
HEADER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("generationtime_ms", T.DoubleType()),
    ("utc_offset_seconds", T.LongType()),
    ("timezone", T.StringType()),
    ("timezone_abbreviation", T.StringType()),
    ("elevation", T.DoubleType()),
)


@dataclass(frozen=True)
class FeedSpec:
    """One feed: name, file prefix and hourly measures (name, element type)."""

    name: str
    prefix: str
    measures: tuple[tuple[str, T.DataType], ...]

    @property
    def measure_names(self) -> list[str]:
        return [m for m, _ in self.measures]

    @property
    def glob(self) -> str:
        return f"{self.prefix}*.json"

    def hourly_type(self) -> T.StructType:
        fields = [T.StructField("time", T.ArrayType(T.StringType()))]
        fields += [T.StructField(m, T.ArrayType(t)) for m, t in self.measures]
        return T.StructType(fields)

    def units_type(self) -> T.StructType:
        names = ["time", *self.measure_names]
        return T.StructType([T.StructField(n, T.StringType()) for n in names])

    def document_schema(self, corrupt_column: str | None = None) -> T.StructType:
        """Declared schema of one landed JSON document."""
        fields = [T.StructField(n, t) for n, t in HEADER_FIELDS]
        fields.append(T.StructField("hourly_units", self.units_type()))
        fields.append(T.StructField("hourly", self.hourly_type()))
        if corrupt_column:
            fields.append(T.StructField(corrupt_column, T.StringType()))
        return T.StructType(fields)


# Weather measures in document order.
WEATHER = FeedSpec(
    name="weather",
    prefix="weather_",
    measures=(
        ("temperature_2m", T.DoubleType()),
        ("relative_humidity_2m", T.LongType()),
        ("apparent_temperature", T.DoubleType()),
        ("wind_speed_10m", T.DoubleType()),
        ("surface_pressure", T.DoubleType()),
        ("cloud_cover", T.LongType()),
        ("uv_index", T.DoubleType()),
    ),
)

# Air-quality measures in document order.
AIR_QUALITY = FeedSpec(
    name="aq",
    prefix="aq_",
    measures=(
        ("pm2_5", T.DoubleType()),
        ("ozone", T.DoubleType()),
        ("european_aqi", T.LongType()),
    ),
)

FEEDS = {WEATHER.name: WEATHER, AIR_QUALITY.name: AIR_QUALITY}

FACT_MEASURES: list[str] = WEATHER.measure_names + AIR_QUALITY.measure_names
THRESHOLDS_ID = "trapezoid"


@dataclass(frozen=True)
class Kpi:
    """Trapezoid KPI: score rises over ``rise``, is 1 on ``peak``, falls over ``fall``.

    A bound pair is ``None`` when the trapezoid has no such slope.
    """

    metric: str
    rise: tuple[int, int] | None
    peak: tuple[int, int]
    fall: tuple[int, int] | None

    def params(self) -> list[tuple[str, int]]:
        """Threshold columns in stored order: rising slope, falling slope, peak."""
        out: list[tuple[str, int]] = []
        if self.rise is not None:
            out += [("pos_slope_start", self.rise[0]), ("pos_slope_end", self.rise[1])]
        if self.fall is not None:
            out += [("neg_slope_start", self.fall[0]), ("neg_slope_end", self.fall[1])]
        out += [("peak_start", self.peak[0]), ("peak_end", self.peak[1])]
        return [(f"{self.metric}_{p}", v) for p, v in out]


# The seven KPI trapezoids (rise start/end, peak start/end, fall start/end),
# as documented for the thresholds dimension.
KPIS: tuple[Kpi, ...] = (
    Kpi("apparent_temperature", rise=(10, 15), peak=(15, 22), fall=(22, 26)),
    Kpi("surface_pressure", rise=(1010, 1020), peak=(1020, 1030), fall=None),
    Kpi("surface_pressure_delta", rise=(-5, 3), peak=(3, 5), fall=None),
    Kpi("european_aqi", rise=None, peak=(0, 25), fall=(25, 100)),
    Kpi("cloud_cover", rise=None, peak=(0, 50), fall=(50, 90)),
    Kpi("relative_humidity_2m", rise=(30, 40), peak=(40, 60), fall=(60, 80)),
    Kpi("wind_speed_10m", rise=(0, 12), peak=(12, 19), fall=(19, 39)),
)
KPI_BY_METRIC = {k.metric: k for k in KPIS}

# Documented realistic ranges (inclusive): apparent temperature in °C,
# pressure in hPa, wind in km/h, pressure change per hour in hPa.
RANGES: dict[str, tuple[float, float]] = {
    "apparent_temperature": (-20.0, 45.0),
    "surface_pressure": (954.4, 1060.8),
    "wind_speed_10m": (0.0, 118.0),
    "surface_pressure_delta": (-5.0, 5.0),
}
