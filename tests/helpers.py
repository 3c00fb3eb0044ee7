"""Builders of small made-up feed envelopes and listing records for tests."""

from __future__ import annotations

import datetime as dt

BIKE_ENTITY = ("struct<bike_id:string,vehicle_type_id:string,lat:double,lon:double,current_range_meters:double,"
               "rental_uris:struct<app:string>,is_reserved:string,is_disabled:string>")
BIKE_ENVELOPE = (f"source_file string, landed_at timestamp, data struct<bikes:array<{BIKE_ENTITY}>>, "
                 "last_updated bigint, ttl bigint, version string")

T0 = dt.datetime(2024, 5, 6, 0, 0, tzinfo=dt.timezone.utc)


def bike(bike_id, lat=45.0, reserved="0", disabled="false", vtype="1"):
    return (bike_id, vtype, lat, 12.0, None, {"app": f"app://{bike_id}"}, reserved, disabled)


def bike_envelopes(spark, rows):
    """``rows``: (minutes after T0 when landed, version, list of bikes or None, file name)."""
    data = [
        (name, T0 + dt.timedelta(minutes=m), None if bikes is None else {"bikes": bikes}, v, 60, "2.3")
        for m, v, bikes, name in rows
    ]
    return spark.createDataFrame(data, BIKE_ENVELOPE)
