"""Declared schemas of the input tables.

Column names and types are part of the contract with upstream producers: the
readers check a table against these before any job uses it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    kinds = {"long": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Operation log: one row per app operation of an account, train and score logs stacked.
OPERATIONS = _schema(
    "uid long, day int, mode string, success int, time string, os string, version string, "
    "device1 string, device2 string, device_code1 string, device_code2 string, device_code3 string, "
    "mac1 string, mac2 string, ip1 string, ip2 string, ip1_sub string, ip2_sub string, "
    "wifi string, geo_code string, split string"
)

# Transaction log: one row per payment, same conventions as the operation log.
TRANSACTIONS = _schema(
    "uid long, day int, time string, channel string, trans_amt double, amt_src1 string, "
    "merchant string, code1 string, code2 string, trans_type1 string, acc_id1 string, "
    "device_code1 string, device_code2 string, device_code3 string, device1 string, device2 string, "
    "mac1 string, ip1 string, bal double, amt_src2 string, acc_id2 string, acc_id3 string, "
    "geo_code string, trans_type2 string, market_code string, market_type string, ip1_sub string, "
    "split string"
)

# Training labels (1 risky, 0 normal) and the template of accounts to score.
TAGS = _schema("uid long, tag int")
SCORE_TEMPLATE = _schema("uid long, tag double")

# Explicit ratings of a fixed item catalogue, split into base (train) and test rows.
USER_RATINGS = _schema("user_id long, item_id long, rating int, ts long, split string")

# Numeric table of eight measurements with a binary label.
HEALTH_RECORDS = _schema(
    "record_id long, split string, f1 double, f2 double, f3 double, f4 double, "
    "f5 double, f6 double, f7 double, f8 double, label int"
)

SCHEMAS: dict[str, StructType] = {
    "operations": OPERATIONS,
    "transactions": TRANSACTIONS,
    "tags": TAGS,
    "score_template": SCORE_TEMPLATE,
    "user_ratings": USER_RATINGS,
    "health_records": HEALTH_RECORDS,
}

HEALTH_FEATURES = [f"f{i}" for i in range(1, 9)]
