"""Column lists, declared types and label maps of the meter tables.

The names and their order are part of each table's published layout; the
values below must stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 column names a meter export header must carry, in standard order.
BRONZE_HEADER = [
    "PARK_CODE", "PARK_NAME", "METER_DESC", "ADDRESS", "USER_NUMBER", "END_DATE",
    "FREE_DURATION", "CURRENCY", "SERVER_DATE", "METER_DATE", "METER_CODE", "AMOUNT",
    "PAYMENT_MEAN", "TOTAL_DURATION", "PAID_DURATION", "SYSTEM_ID", "PRINTED_ID",
    "ZONE_DESC", "CIRCUIT_DESC", "ORIGIN", "CARD_TRANS_ID",
]

# Bronze as loaded to a table: the header names in lower case.
BRONZE_COLUMNS = [name.lower() for name in BRONZE_HEADER]

# Declared Bronze types; ids are whole numbers, durations int, amount double.
BRONZE_TYPES = {
    "park_code": T.LongType(),
    "park_name": T.StringType(),
    "meter_desc": T.StringType(),
    "address": T.StringType(),
    "user_number": T.LongType(),
    "end_date": T.StringType(),
    "free_duration": T.IntegerType(),
    "currency": T.StringType(),
    "server_date": T.StringType(),
    "meter_date": T.StringType(),
    "meter_code": T.LongType(),
    "amount": T.DoubleType(),
    "payment_mean": T.StringType(),
    "total_duration": T.IntegerType(),
    "paid_duration": T.IntegerType(),
    "system_id": T.LongType(),
    "printed_id": T.LongType(),
    "zone_desc": T.StringType(),
    "circuit_desc": T.StringType(),
    "origin": T.StringType(),
    "card_trans_id": T.StringType(),
}

# Bronze column -> Silver column; the two durations are derived separately.
SILVER_RENAMES = {
    "payment_mean": "payment_mean",
    "origin": "origin",
    "server_date": "server_time",
    "meter_date": "terminal_date",
    "meter_code": "terminal_code",
    "amount": "amount",
    "system_id": "system_id",
    "printed_id": "printed_id",
    "zone_desc": "zone_desc",
    "circuit_desc": "circuit_desc",
    "park_code": "park_code",
    "park_name": "park",
    "meter_desc": "terminal_description",
    "address": "address",
    "user_number": "user_type",
    "end_date": "end_date",
    "free_duration": "free_duration",
    "currency": "currency",
    "card_trans_id": "banking_id",
}

# Silver placeholders, written as empty text.
SILVER_PLACEHOLDERS = ["type", "product_name", "user_name"]

# The 26 Silver columns in their fixed order.
SILVER_COLUMNS = [
    "payment_mean", "origin", "server_time", "terminal_date", "terminal_code",
    "amount", "total_duration", "paid_duration", "total_duration_in_mins",
    "paid_duration_in_mins", "system_id", "printed_id", "zone_desc", "circuit_desc",
    "park_code", "park", "terminal_description", "address", "type", "user_type",
    "end_date", "free_duration", "currency", "banking_id", "product_name", "user_name",
]

SILVER_SCHEMA = T.StructType([
    T.StructField("payment_mean", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("server_time", T.StringType()),
    T.StructField("terminal_date", T.StringType()),
    T.StructField("terminal_code", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("total_duration", T.StringType()),
    T.StructField("paid_duration", T.StringType()),
    T.StructField("total_duration_in_mins", T.LongType()),
    T.StructField("paid_duration_in_mins", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("printed_id", T.LongType()),
    T.StructField("zone_desc", T.StringType()),
    T.StructField("circuit_desc", T.StringType()),
    T.StructField("park_code", T.LongType()),
    T.StructField("park", T.StringType()),
    T.StructField("terminal_description", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("user_type", T.LongType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("free_duration", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("banking_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("user_name", T.StringType()),
])

# Human display labels of the Silver columns, in Silver order; two keep a colon.
DISPLAY_LABELS = [
    "Payment Mean", "Origin", "Server Time", "Terminal Date", "Terminal Code", "Amount",
    "Total Duration", "Paid Duration", "Total Duration in mins", "Paid Duration in mins",
    "System ID", "Printed ID", "Zone Desc", "Circuit Desc", "Park Code", "Park",
    "Terminal Description", "Address", "Type", "User Type:", "End Date", "Free Duration:",
    "Currency", "Banking id", "Product Name", "User Name",
]

# The 24 staging columns in their fixed order.
STAGING_COLUMNS = [
    "payment_method", "transaction_origin", "server_timestamp", "terminal_timestamp",
    "terminal_id", "amount", "total_duration_minutes", "paid_duration_minutes",
    "system_id", "printed_id", "zone_name", "circuit_type", "park_id", "park_name",
    "terminal_description", "transaction_type", "address", "user_type", "end_timestamp",
    "free_duration_mins", "currency", "banking_id", "product_name", "user_name",
]

# Weekly summary: column name -> label written in the report file header.
WEEKLY_LABELS = {
    "park": "park",
    "total_revenue_eur": "Total Revenue (EUR)",
    "total_transactions": "Total Transactions",
    "avg_transaction_value_eur": "Avg Transaction Value (EUR)",
    "avg_paid_duration_mins": "Avg Paid Duration (mins)",
    "card_transactions": "Card Transactions",
    "coin_transactions": "Coin Transactions",
}
WEEKLY_COLUMNS = list(WEEKLY_LABELS)

# Payment method texts accepted after normalisation.
PAYMENT_METHODS = ["Coins", "Card"]

# Normalisation of payment methods: upper-cased raw text -> Silver value.
PAYMENT_MAPPING = {"COINS": "Coins", "CARD": "Card"}

# The delivered-file manifest and report pointer tables.
METER_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("delivery_week", T.DateType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])
