"""What becomes of every delivered hour, and which days of the facts are incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.functions.time import known_zone, skipped_hour
from hourwise.operators.normalize import first_hours, first_landing, hours_delivered
from hourwise.operators.versions import DAY, VERSION
from hourwise.specs import AIR_QUALITY, WEATHER

#: Why an hour isn't in the facts, the first reason that applies; else it is.
FATES = ("unversioned", "untimed", "superseded", "unmatched", "in_facts")


def hour_fates(weather_docs: DataFrame, aq_docs: DataFrame) -> DataFrame:
    """Per feed and site: files, hours delivered, and the hours of each fate, which add up to them.

    An hour is lost if its file has no version, if its time can't be read, if a newer file of its feed covers its
    day, or if the other feed has no hour left at its time.  Hours are counted per time and version before they are
    compared, and both feeds of a site's day meet in one shuffle.
    """
    hours, files = [], []
    for name, docs, spec in ((WEATHER.name, weather_docs, WEATHER), (AIR_QUALITY.name, aq_docs, AIR_QUALITY)):
        counted = first_hours(docs, spec).groupBy("site_id", "time", VERSION).agg(F.count("*").alias("n"))
        hours.append(counted.withColumn("feed", F.lit(name)))
        per_file = first_landing(docs, derived={"_hours": hours_delivered(spec)}).groupBy("site_id", "_source_file").agg(F.max("_hours").alias("n"))
        files.append(per_file.groupBy("site_id").agg(F.count("*").alias("files"), F.count_if(F.col("n") == 0).alias("files_without_hours")).withColumn("feed", F.lit(name)))

    fates = _with_fate(hours[0].unionByName(hours[1]))
    counts = fates.groupBy("feed", "site_id").agg(F.sum("n").alias("hours"), *(F.sum(F.when(F.col("fate") == x, F.col("n"))).alias(x) for x in FATES))
    joined = files[0].unionByName(files[1]).join(counts, ["feed", "site_id"], "left")
    return joined.select("feed", "site_id", "files", "files_without_hours", *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("hours", *FATES)))


def _with_fate(hours: DataFrame) -> DataFrame:
    known = F.col(VERSION).isNotNull() & F.col("time").isNotNull()
    day = Window.partitionBy("site_id", DAY)
    is_feed = lambda name: F.col("feed") == name
    newest = F.when(is_feed(WEATHER.name), F.max(F.when(known & is_feed(WEATHER.name), F.col(VERSION))).over(day))
    newest = newest.otherwise(F.max(F.when(known & is_feed(AIR_QUALITY.name), F.col(VERSION))).over(day))
    left = hours.withColumn(DAY, F.to_date("time")).withColumn("_newest", newest).withColumn("_left", known & (F.col(VERSION) == F.col("_newest")))
    hour = Window.partitionBy("site_id", DAY, "time")  # the shuffle by day serves this, too
    feeds = [F.max(F.coalesce(F.col("_left"), F.lit(False)) & is_feed(x)).over(hour) for x in (WEATHER.name, AIR_QUALITY.name)]
    fate = F.when(F.col(VERSION).isNull(), "unversioned").when(F.col("time").isNull(), "untimed").when(~F.col("_left"), "superseded")
    return left.withColumn("_both", feeds[0] & feeds[1]).withColumn("fate", fate.when(~F.col("_both"), "unmatched").otherwise("in_facts"))


def backfill_requests(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Date ranges to request again: for each site, unbroken runs of days that lack facts between its first and last one.

    ``facts`` has site_id and time.  A complete day has a fact at each full hour that its site's clocks show.  Days are
    compared as one row with the set of its hours, so no row is made for each hour.
    """
    timed = facts.where(F.col("time").isNotNull())
    present = timed.groupBy("site_id", F.to_date("time").alias("day")).agg(F.collect_set(F.when(F.minute("time") == 0, F.hour("time"))).alias("present"))
    spans = present.groupBy("site_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = spans.join(sites.select("site_id", "latitude", "longitude", "timezone"), "site_id")
    grid = grid.withColumn("day", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY")))).join(present, ["site_id", "day"], "left")
    lacking = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda x: ~F.coalesce(F.array_contains("present", x), F.lit(False)))
    at = lambda x: F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=x)
    skipped = lambda x: F.when(known_zone(F.col("timezone")), skipped_hour(at(x), F.col("timezone"))).otherwise(False)
    lacking = F.filter(lacking, lambda x: ~skipped(x))
    gaps = grid.withColumn("missing", F.size(lacking)).where("missing > 0")
    # days of one range are as far apart as their numbers
    number = F.row_number().over(Window.partitionBy("site_id").orderBy("day"))
    ranges = gaps.withColumn("_range", F.date_sub("day", number)).groupBy("site_id", "latitude", "longitude", "timezone", "_range")
    found = ranges.agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").alias("days"), F.sum("missing").cast("bigint").alias("missing_hours"))
    return found.drop("_range")
