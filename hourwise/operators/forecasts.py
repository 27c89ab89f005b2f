"""How far forecasts were off, against the values issued once the hour had passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.time import local_to_utc, seconds_between
from hourwise.operators.normalize import first_landing, hourly_rows, with_version
from hourwise.operators.versions import VERSION
from hourwise.specs import WEATHER, FeedSpec

MEASURES = ("temperature_2m", "wind_speed_10m", "surface_pressure")


def forecast_accuracy(docs: DataFrame, spec: FeedSpec = WEATHER, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per site and whole hours of lead: forecasts, and the mean error and mean absolute error of each measure.

    An hour's instant is its local time less its own document's UTC offset, so documents that state different offsets
    still meet.  Values of a version later than the instant are records; the newest version's mean is the actual
    value.  All others are forecasts, and count if their instant has a record.  Records are combined per
    version before the newest one is taken.
    """
    files = with_version(first_landing(docs), spec).where(F.col(VERSION).isNotNull())
    hours = hourly_rows(files, spec, keep=["site_id", "utc_offset_seconds", VERSION])
    hours = hours.select("site_id", VERSION, local_to_utc("time", "utc_offset_seconds").alias("instant"), *measures).where("instant IS NOT NULL")
    later = F.col(VERSION) > F.col("instant")
    records = hours.where(later).groupBy("site_id", "instant", VERSION).agg(*(F.avg(x).alias(x) for x in measures))
    actual = records.groupBy("site_id", "instant").agg(F.max_by(F.struct(*measures), VERSION).alias("actual"))
    lead = F.floor(seconds_between(F.col(VERSION), F.col("instant")) / 3600).cast("bigint")
    pairs = hours.where(~later).join(actual, ["site_id", "instant"]).withColumn("lead_hours", lead)
    errors = {x: F.col(x) - F.col("actual")[x] for x in measures}
    means = [y for x, error in errors.items() for y in (F.avg(error).alias(f"{x}_bias"), F.avg(F.abs(error)).alias(f"{x}_mae"))]
    return pairs.groupBy("site_id", "lead_hours").agg(F.count("*").alias("forecasts"), *means)
