"""Month and day fields come from UTC whatever the session's time zone."""

from datetime import datetime, timezone

from bibrank.operators.stats import late_loaded_records


def test_late_rows_use_utc_months_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [
        # 2024-03-01 02:00 UTC is still February in Los Angeles, but March in UTC.
        (1, "dumps/2024-02/p.xml", datetime(2024, 3, 1, 2, 0, tzinfo=timezone.utc)),
        (2, "dumps/2024-02/p.xml", datetime(2024, 2, 29, 23, 0, tzinfo=timezone.utc)),
        (3, "dumps/2024-01/p.xml", None),
        (4, "elsewhere/p.xml", datetime(2025, 1, 1, tzinfo=timezone.utc)),
    ]
    try:
        for session_zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            df = spark.createDataFrame(rows, "record_id long, path string, loaded_at timestamp")
            got = {(r.record_id, r.months_late) for r in late_loaded_records(df, session_zone).collect()}
            assert got == {(1, 1)}, session_zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
