"""Every job with reference SQL returns the same rows as the SQL, on the small and the odd tables."""

import pytest

from hourwise.jobs import audits, audits_sql, facts, facts_sql, silver, silver_sql
from tests.compare import diff, duck
from tests.conftest import data_dirs


def test_approx_percentiles_within_rank_error(spark):
    data_dir = data_dirs()[0]
    got = facts.approx_monthly_percentiles(spark, data_dir).collect()
    con = duck(data_dir)
    values = con.sql(facts_sql.FACTS_CTE + "SELECT site_id, year(time) y, month(time) m, list(apparent_temperature ORDER BY apparent_temperature) FILTER (WHERE apparent_temperature IS NOT NULL), count(*) FROM facts GROUP BY ALL").fetchall()
    exact = {(s, y, m): (vals, n) for s, y, m, vals, n in values}
    for r in got:
        vals, n = exact[(r["site_id"], r["year"], r["month"])]
        assert r["hours"] == n
        for q, col in ((0.5, "apparent_temperature_p50"), (0.9, "apparent_temperature_p90")):
            import math

            want_rank = max(1, math.ceil(q * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= max(1, 0.01 * len(vals))


@pytest.mark.parametrize("ansi,zone", [("true", "Europe/Berlin"), ("false", "Europe/Berlin"), ("false", "UTC")])
def test_jobs_ignore_session_zone_and_ansi_mode(spark, data_root, ansi, zone):
    import os

    data_dir = os.path.join(data_root, "odd")
    jobs = [
        (facts.hourly_facts, facts_sql.HOURLY_FACTS_SQL),
        (silver.latest_hourly, silver_sql.LATEST_HOURLY_SQL),
        (audits.daily_winner_audit, audits_sql.DAILY_WINNER_AUDIT_SQL),
        (audits.landing_delays, audits_sql.LANDING_DELAYS_SQL),
    ]
    before = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for job, sql in jobs:
            only_spark, only_sql = diff(job(spark, data_dir), duck(data_dir), sql)
            assert not only_spark and not only_sql, (job.__name__, list(only_spark.items())[:2], list(only_sql.items())[:2])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
