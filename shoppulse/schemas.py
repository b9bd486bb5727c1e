"""Explicit schemas of the input tables and of the stored outputs.

Every field is nullable.  Ids, codes and amounts are text on the wire, as
the app and the change feed send them; jobs parse them with ``try_cast`` so
that one bad value gives NULL instead of failing a batch.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LAUNCH_FIELDS = ["seq", "type", "mid", "uid", "appid", "area", "os", "ch", "vs", "ts"]
ACTION_FIELDS = ["seq", "type", "mid", "uid", "appid", "area", "os", "evid",
                 "pgid", "npgid", "itemid", "ts"]
ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
LINE_FIELDS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]

LAUNCH_LOG = _struct(*[(f, L if f in ("seq", "ts") else S) for f in LAUNCH_FIELDS])
ACTION_LOG = _struct(*[(f, L if f in ("seq", "ts") else S) for f in ACTION_FIELDS])
ORDER_INFO = _struct(*[(f, S) for f in ORDER_FIELDS],
                     ("seq", L), ("arrival_ts", T.TimestampType()))
ORDER_DETAIL = _struct(*[(f, S) for f in LINE_FIELDS],
                       ("seq", L), ("arrival_ts", T.TimestampType()))
USER_INFO = _struct(*[(f, S) for f in USER_FIELDS], ("seq", L))
CHANGE_ENTRY = _struct(
    ("entry_type", S), ("db", S), ("table_name", S), ("event_type", S),
    ("rows", T.ArrayType(T.ArrayType(_struct(("name", S), ("value", S))))),
    ("seq", L))
RAW_LOG = _struct(("seq", L), ("received_at", T.TimestampType()), ("value", S))

INPUTS = {
    "launch_log": LAUNCH_LOG,
    "action_log": ACTION_LOG,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "change_entry": CHANGE_ENTRY,
    "raw_log": RAW_LOG,
}

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

SALE_DETAIL_FIELDS = ["order_detail_id", "order_id", "order_status", "create_time",
                      "user_id", "sku_id", "user_gender", "user_age", "user_level",
                      "sku_price", "sku_name", "dt"]
