"""Declared tables: the money-in fact, the calendar and the watermark table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 6)

BASE_SOURCES = {"CARD": "card_money_in", "ACCOUNT": "account_money_in"}
DETAIL_SOURCE = "money_in_details"
RATES_SOURCE = "currency_rates"

# Watermark names, one per source table, as the control table stores them.
MARK_NAMES = {
    "card_money_in": "Card_MoneyIn",
    "account_money_in": "Account_MoneyIn",
    "money_in_details": "MoneyIn_Extended_Details",
}

BASE_COLUMNS = [
    "TransactionID", "CustomerID", "TransactionDate", "Currency", "Amount",
    "CompanyID", "CompanyCategory", "UpdateDate",
]
DETAIL_COLUMNS = ["TransactionID", "TransactionMethod", "In_fee", "UpdateDate"]

FACT_SCHEMA = T.StructType([
    T.StructField("Fact_MoneyIn_SK", T.LongType(), False),
    T.StructField("TransactionID", T.StringType(), False),
    T.StructField("Transaction_Source", T.StringType(), False),
    T.StructField("TransactionDate_SK", T.IntegerType(), False),
    T.StructField("CustomerID", T.StringType(), False),
    T.StructField("CompanyID", T.StringType(), False),
    T.StructField("CompanyCategory", T.StringType(), True),
    T.StructField("TransactionMethod", T.StringType(), True),
    T.StructField("Currency", T.StringType(), False),
    T.StructField("Amount", MONEY, False),
    T.StructField("In_Fee", MONEY, True),
    T.StructField("Amount_USD", MONEY, True),
    T.StructField("Exchange_Rate_Used", RATE, True),
    T.StructField("Exchange_Rate_Date", T.DateType(), True),
    T.StructField("UpdateDate", T.TimestampNTZType(), False),
    T.StructField("ETL_Load_Timestamp", T.TimestampNTZType(), False),
    T.StructField("ETL_Batch_ID", T.StringType(), True),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("Date_SK", T.IntegerType(), False),
    T.StructField("Full_Date", T.DateType(), False),
    T.StructField("Year", T.ShortType(), False),
    T.StructField("Quarter", T.ShortType(), False),
    T.StructField("Month", T.ShortType(), False),
    T.StructField("Month_Name", T.StringType(), False),
    T.StructField("Week_Of_Year", T.ShortType(), False),
    T.StructField("Day_Of_Month", T.ShortType(), False),
    T.StructField("Day_Of_Week", T.ShortType(), False),
    T.StructField("Day_Name", T.StringType(), False),
    T.StructField("Is_Weekend", T.BooleanType(), False),
    T.StructField("Is_Holiday", T.BooleanType(), False),
])

WATERMARK_SCHEMA = T.StructType([
    T.StructField("Table_Name", T.StringType(), False),
    T.StructField("Last_UpdateDate", T.TimestampNTZType(), False),
    T.StructField("Last_Run_TS", T.TimestampNTZType(), True),
])

# Length limits of the fact's string columns (characters).
FACT_MAX_LENGTH = {
    "TransactionID": 50, "CustomerID": 50, "CompanyID": 50,
    "TransactionMethod": 50, "CompanyCategory": 100,
}
