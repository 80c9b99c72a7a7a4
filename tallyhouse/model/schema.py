"""Schemas of the five warehouse tables.

education_status <-+
                   +-- marketing_campaign_deposit     from the marketing database
marital_status   <-+
customers        <---- transactions                   both from the transaction feed
"""

from __future__ import annotations

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.operators.tables import Field, Table

GENDERS = ("Male", "Female", "Other")
# The feed's sentinel value for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1800, 1, 1)

AUDIT_FIELDS = (
    Field("created_at", TimestampNTZType(), defaults_to_load_time=True),
    Field("updated_at", TimestampNTZType(), defaults_to_load_time=True),
)


def _build_lookup_table(name: str, key: str) -> Table:
    fields = (
        Field(key, LongType()),
        Field("value", StringType(), max_length=50, unique=True),
        *AUDIT_FIELDS,
    )
    return Table(name, fields, serial_key=True)


EDUCATION = _build_lookup_table("education_status", "education_id")
MARITAL = _build_lookup_table("marital_status", "marital_id")

CAMPAIGN = Table(
    "marketing_campaign_deposit",
    (
        Field("loan_data_id", LongType()),
        Field("age", IntegerType()),
        Field("job", StringType(), max_length=100),
        Field("marital_id", LongType(), references=MARITAL),
        Field("education_id", LongType(), references=EDUCATION),
        Field("default", BooleanType()),
        Field("balance", IntegerType()),
        Field("housing", BooleanType()),
        Field("loan", BooleanType()),
        Field("contact", StringType(), max_length=50),
        Field("day", IntegerType()),
        Field("month", StringType(), max_length=10),
        Field("duration", IntegerType()),
        Field("duration_in_year", IntegerType()),
        Field("campaign", IntegerType()),
        Field("days_since_last_campaign", IntegerType()),
        Field("previous_campaign_contacts", IntegerType()),
        Field("previous_campaign_outcome", StringType(), max_length=50),
        Field("subscribed_deposit", BooleanType()),
        *AUDIT_FIELDS,
    ),
    serial_key=True,
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", StringType(), max_length=50),
        Field("birth_date", DateType()),
        Field("gender", StringType(), max_length=10, allowed=GENDERS),
        Field("location", StringType(), max_length=255),
        Field("account_balance", DoubleType()),
        *AUDIT_FIELDS,
    ),
)

TRANSACTIONS = Table(
    "transactions",
    (
        Field("transaction_id", StringType()),
        Field("customer_id", StringType(), references=CUSTOMERS),
        Field("transaction_date", DateType()),
        Field("transaction_time", StringType()),
        Field("transaction_amount", DoubleType()),
        *AUDIT_FIELDS,
    ),
)

TABLES = (EDUCATION, MARITAL, CAMPAIGN, CUSTOMERS, TRANSACTIONS)
