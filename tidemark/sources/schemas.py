"""Declared schemas of the event tables; nothing is inferred from the data."""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

APP_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

RECEIPTS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

URL_CLICKS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("click_url", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

CLICK_ARRIVALS = T.StructType([
    *URL_CLICKS.fields,
    T.StructField("arrived_at", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SHOP_PRICES = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "app_events": APP_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "sensor_readings": SENSOR_READINGS,
    "url_clicks": URL_CLICKS,
    "click_arrivals": CLICK_ARRIVALS,
    "shop_prices": SHOP_PRICES,
    "documents": DOCUMENTS,
}
