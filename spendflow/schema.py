"""Schemas and listed dimension members shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Stored money: yuan with two decimals."""

TOTAL = T.DecimalType(28, 2)
"""Summed money: what ``sum`` of a decimal(18,2) column yields."""

MEAN_MONEY = T.DecimalType(20, 2)
"""A rounded mean amount."""

# The listed members of each dimension, in slot order.  These strings must
# match the data exactly; the English glosses are only comments.
CITY_MEMBERS = ["北京", "上海", "广州", "深圳", "杭州", "成都", "武汉", "南京"]  # Beijing, Shanghai, Guangzhou, Shenzhen, Hangzhou, Chengdu, Wuhan, Nanjing
GENDER_MEMBERS = ["男", "女"]  # male, female
PAYMENT_MEMBERS = ["银联", "支付宝", "微信", "现金"]  # UnionPay, Alipay, WeChat, cash
GOODS_MEMBERS = ["交通", "餐饮", "娱乐", "教育", "住房", "其他"]  # transport, dining, entertainment, education, housing, other
AGE_MEMBERS = ["18-25", "26-35", "36-45", "46-55", "55+"]
DEVICE_MEMBERS = ["iOS", "Android", "PC", "H5"]
ACTION_MEMBERS = ["view", "click", "add_cart", "purchase", "pay"]

UNKNOWN = "未知"
"""Placeholder for a missing dimension value ("unknown")."""

DOMAINS = {
    "city": CITY_MEMBERS,
    "gender": GENDER_MEMBERS,
    "payment": PAYMENT_MEMBERS,
    "goods_type": GOODS_MEMBERS,
    "age_group": AGE_MEMBERS,
    "device": DEVICE_MEMBERS,
    "action": ACTION_MEMBERS,
}

SPEND_DIMENSIONS = ["city", "gender", "payment", "goods_type"]
"""The dimensions a spend vector covers, in slot-block order."""

REPORT_DIMENSIONS = ["city", "gender", "payment", "goods_type", "age_group", "device", "action"]
"""The seven one-dimension breakdowns of a report, in section order."""

TRANSACTION = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("goods_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("payment", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
"""Canonical transaction record: one row per record of a batch."""

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

REPORTING_COLUMNS = [
    "user_id",
    "gender",
    "age_group",
    "city",
    "device",
    "goods_type",
    "amount",
    "payment",
    "action",
]
"""The nine columns of the reporting table (no name, no time)."""

RECORD_FIELDS = [
    "user_id",
    "name",
    "phone",
    "gender",
    "age_group",
    "city",
    "device",
    "goods_type",
    "payment",
    "action",
]
"""String fields a JSON record binds by key name."""

MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
"""A message as read from a topic, value already decoded to text."""

VECTOR_MESSAGE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
"""A result-topic message holding one spend vector as JSON text."""

ARCHIVE_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
"""One archived file, as a binary-file reader lists it."""
