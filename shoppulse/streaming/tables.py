"""The keyed tables the streaming jobs maintain."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from ..operators.orders import ORDER_FACT_FIELDS
from ..schemas import LAUNCH_LOG, MONEY, SALE_DETAIL_FIELDS, USER_INFO, L, S
from ..sources.keyed import KeyedTable
from .totals import RunningTotals


def _fields(schema: T.StructType, extra: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in extra])


DEVICE_DAY = _fields(LAUNCH_LOG, [("log_date", S), ("log_hour", S)])
ORDER_FACT = T.StructType([T.StructField(c, MONEY if c == "total_amount" else S)
                           for c in ORDER_FACT_FIELDS])
SALE_DETAIL = T.StructType([T.StructField(c, T.IntegerType() if c == "user_age" else
                                          MONEY if c == "sku_price" else S)
                            for c in SALE_DETAIL_FIELDS])
COUPON_ALERT = T.StructType([
    T.StructField("alert_id", S), T.StructField("mid", S),
    T.StructField("uids", T.ArrayType(S)), T.StructField("itemids", T.ArrayType(S)),
    T.StructField("events", T.ArrayType(S)), T.StructField("ts", L), T.StructField("log_date", S)])
MIRROR = T.StructType([T.StructField("seq", L), T.StructField("row_pos", T.IntegerType()), T.StructField("db", S),
                       T.StructField("table_name", S), T.StructField("id", S),
                       T.StructField("fields", T.MapType(S, S)), T.StructField("own_key", S),
                       T.StructField("source", S)])


def device_day_table(path: str) -> KeyedTable:
    """First launch per device and UTC day, partitioned by day."""
    return KeyedTable(path, DEVICE_DAY, ("log_date", "mid"), "log_date")


def order_fact_table(path: str) -> KeyedTable:
    """Orders by id, partitioned by creation day; a later delivery overwrites."""
    return KeyedTable(path, ORDER_FACT, ("id",), "create_date")


# The user table is ordered by a hash of the id and partitioned by the hash's
# first six bits, so each id falls into one bucket and there into one page.
USER_TABLE = _fields(USER_INFO, [("id_hash", L), ("id_bucket", T.IntegerType())])


def user_place(id_col: str) -> dict[str, Column]:
    """The hash and bucket of a user id."""
    place = F.xxhash64(id_col)
    return {"id_hash": place, "id_bucket": F.shiftright(place, 58).cast("int")}


def user_table(path: str) -> KeyedTable:
    """Current user versions by id; the largest ``seq`` wins whatever the arrival order."""
    return KeyedTable(path, USER_TABLE, ("id_hash", "id"), "id_bucket", ("seq",))


def sale_index(path: str) -> KeyedTable:
    """Sale detail by line id, partitioned by order day."""
    return KeyedTable(path, SALE_DETAIL, ("order_detail_id",), "dt")


def alert_index(path: str) -> KeyedTable:
    """Coupon alerts by id, partitioned by day; a later write corrects or withdraws an alert."""
    return KeyedTable(path, COUPON_ALERT, ("alert_id",), "log_date")


def _strings(*names: str) -> tuple[T.StructField, ...]:
    return tuple(T.StructField(n, S) for n in names)


def hourly_device_table(path: str, devices_path: str | None = None) -> RunningTotals:
    """Devices by day and hour of their first launch."""
    first = (T.StructField("ts", L), T.StructField("seq", L))
    return RunningTotals(path, devices_path or f"{path}/devices", _strings("day", "mid"), first,
                         _strings("log_date", "log_hour"), "devices")


def new_device_table(path: str) -> RunningTotals:
    """Devices by the day on which they were first seen."""
    return RunningTotals(f"{path}/days", f"{path}/devices", _strings("mid"), (T.StructField("ts", L),),
                         _strings("first_date"), "new_devices")


def hourly_order_table(path: str) -> RunningTotals:
    """Order counts and amounts by creation day and hour."""
    version = (T.StructField("seq", L), T.StructField("arrival_ts", T.TimestampType()))
    return RunningTotals(f"{path}/hours", f"{path}/orders", _strings("id"), version,
                         _strings("create_date", "create_hour"), "orders", "order_amount", newest=True)


def mirror_table(path: str) -> KeyedTable:
    """Current rows of the shop's tables, in one partition (``source``, as ``shop.order_info``) per table."""
    return KeyedTable(path, MIRROR, ("db", "table_name", "id", "own_key"), "source", ("seq", "row_pos"))
