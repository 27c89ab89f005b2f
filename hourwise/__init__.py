"""hourwise: Spark-native pipeline for re-issued hourly measurement feeds.

Weather and air-quality forecast documents land as JSON files, one per fetch.
Each document holds parallel hourly lists.  The library turns them into
hourly rows, keeps the newest issue of every site and measurement day, aligns
the two feeds on time, derives pressure changes and publishes a small star
schema (facts, time dimension, thresholds dimension) with trapezoid KPI
scores and calendar summaries.  Every step is a plain DataFrame transform so
Catalyst plans it and the work is spread over the cluster.
"""

from hourwise.specs import AIR_QUALITY, KPIS, RANGES, WEATHER, FeedSpec, Kpi

__all__ = ["AIR_QUALITY", "KPIS", "RANGES", "WEATHER", "FeedSpec", "Kpi"]
