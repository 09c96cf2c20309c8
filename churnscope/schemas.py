"""Fixed raw-table schemas, clean category domains and the model feature lists."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("seats", T.IntegerType()),
        T.StructField("signup_ts", T.TimestampType()),
        T.StructField("churned_ts", T.TimestampType()),
        T.StructField("acquisition_ch", T.StringType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("seats", T.IntegerType()),
        T.StructField("mrr", T.DecimalType(12, 2)),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]),
    "invoices": T.StructType([
        T.StructField("invoice_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("issued_ts", T.TimestampType()),
        T.StructField("paid_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("properties", T.StringType()),
    ]),
    "tickets": T.StructType([
        T.StructField("ticket_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("opened_ts", T.TimestampType()),
        T.StructField("closed_ts", T.TimestampType()),
        T.StructField("priority", T.StringType()),
        T.StructField("csat", T.IntegerType()),
    ]),
}

# Snapshot name -> stored raw table name (events land in product_events).
RAW_TABLE_NAMES = {
    "accounts": "accounts",
    "subscriptions": "subscriptions",
    "invoices": "invoices",
    "events": "product_events",
    "tickets": "tickets",
}

# Columns that may be NULL in a raw table; every other column is required.
NULLABLE_COLUMNS = {"churned_ts", "valid_to", "paid_ts", "properties", "closed_ts", "csat"}

# Clean category domains of the raw tables.
PLANS = ["starter", "pro", "enterprise"]
CHANNELS = ["paid", "organic", "referral", "outbound"]
INVOICE_STATUSES = ["paid", "overdue", "failed", "refunded"]
EVENT_TYPES = ["login", "feature_use", "export", "invite_user", "dashboard_view"]
PRIORITIES = ["low", "medium", "high", "urgent"]
TICKET_CATEGORIES = ["billing", "bug", "feature_request", "onboarding", "integration"]

# Seat price per plan (monthly, per seat).
PLAN_SEAT_PRICES = {"starter": 49, "pro": 149, "enterprise": 499}

# The model's 13 numeric features, in vector order.
NUMERIC_FEATURES = [
    "mrr",
    "tenure_months",
    "days_since_signup",
    "current_seats",
    "events_30d",
    "dau_30d_distinct",
    "active_days_30d",
    "stickiness_30d",
    "invoices_paid_count",
    "invoices_overdue_count",
    "invoices_failed_count",
    "tickets_90d",
    "urgent_tickets_90d",
]

# Categorical features, one-hot encoded in this order after the numeric ones.
CATEGORICAL_FEATURES = ["current_plan", "acquisition_channel", "industry"]

# Features compared between the training and current populations for drift
# (both tenure columns are left out: they grow with time by construction).
DRIFT_FEATURES = [
    "mrr",
    "current_seats",
    "events_30d",
    "dau_30d_distinct",
    "active_days_30d",
    "stickiness_30d",
    "invoices_paid_count",
    "invoices_overdue_count",
    "invoices_failed_count",
    "tickets_90d",
    "urgent_tickets_90d",
]

DRIVER_TYPE = T.ArrayType(T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("shap", T.DoubleType()),
    T.StructField("direction", T.StringType()),
]))

# Direction labels attached to a driver: positive contributions raise risk.
RAISES_RISK = "↑ risk"
LOWERS_RISK = "↓ risk"

TIERS = ["critical", "high", "medium", "low"]
