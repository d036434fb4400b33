"""Declared schemas of the six warehouse inputs.

Inputs are read under these schemas; a file whose column types differ fails
the read instead of being cast silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(("user_id", _L), ("joined_at", _TS), ("seller_activated_at", _TS))

USERS_CS = _struct(
    ("user_id", _L),
    ("show_host_activated_at", _TS),
    ("live_show_host_activated_at", _TS),
)

USERS_INFO = _struct(("user_id", _L), ("username", _S))

USER_SEGMENTS = _struct(
    ("id", _L), ("user_type", _S), ("user_segment_daily", _S), ("start_date", _D)
)

SHOWS = _struct(
    ("show_id", _L), ("creator_id", _L), ("title", _S), ("start_at", _TS), ("end_at", _TS)
)

ORDERS = _struct(
    ("order_id", _L),
    ("seller_id", _L),
    ("buyer_id", _L),
    ("show_id", _L),
    ("booked_at", _TS),
    ("order_number_items", _L),
    ("order_gmv_usd", _L),
    ("order_status", _S),
    ("updated_at", _TS),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "dw_users": USERS,
    "dw_users_cs": USERS_CS,
    "dw_users_info": USERS_INFO,
    "dw_user_segments": USER_SEGMENTS,
    "dw_shows": SHOWS,
    "dw_orders": ORDERS,
}
