"""Trip keys must not depend on the session's time zone."""

from farebox.functions.keys import surrogate_key, trip_key


def test_keys_are_the_same_in_every_session_zone(spark):
    found, before = [], spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # 02:30 does not exist on that day in New York
            df = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.25' as at, 1 as id")
            found.append(tuple(df.select(trip_key(df, ["at", "id"]), surrogate_key(df, ["at", "id"])).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1]
