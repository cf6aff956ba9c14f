"""Shared folders and the session time zone."""

from sluice.session import fresh_location, shared_dir, use_utc


def test_fresh_locations_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_location(spark, "job"), fresh_location(spark, "job")
    assert a.startswith(base + "/sluice/job-") and b.startswith(base + "/sluice/job-") and a != b


def test_use_utc_pins_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
