"""The typed ad log: 85 columns in fixed order.

The raw log is a comma-separated line whose fields follow exactly this order, so
ingest reads fields by position and every later job reads columns by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log columns in log order, with their storage type (48 STRING,
# 25 INT, 12 DOUBLE). This order is the field order of a raw log line.
AD_LOG_COLUMNS: tuple[tuple[str, str], ...] = (
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
)

N_FIELDS = len(AD_LOG_COLUMNS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_COLUMNS]
)

NUMERIC_COLUMNS = tuple((name, kind) for name, kind in AD_LOG_COLUMNS if kind != "string")

TAG_STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_key", T.StringType(), True),
        T.StructField("tag", T.StringType(), True),
        T.StructField("weight", T.LongType(), True),
    ]
)

DAILY_STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_key", T.StringType(), True),
        T.StructField("tags", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)


def _funnel_store_schema(keys: list[T.StructField]) -> T.StructType:
    counts = [
        T.StructField(name, T.LongType())
        for name in (
            "ct_initial_request",
            "ct_valid_request",
            "ct_ad_request",
            "ct_join_bidding",
            "ct_success_bidding",
            "ct_show",
            "ct_click",
        )
    ]
    money = [T.StructField(name, T.DoubleType()) for name in ("winprice", "adpayment")]
    return T.StructType(keys + counts + money)


# Running funnel stores kept by the streaming jobs.
REGION_FUNNEL_SCHEMA = _funnel_store_schema(
    [T.StructField("provincename", T.StringType()), T.StructField("cityname", T.StringType())]
)
HOURLY_FUNNEL_SCHEMA = _funnel_store_schema([T.StructField("hour", T.TimestampNTZType())])
