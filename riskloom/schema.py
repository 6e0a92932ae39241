"""Column names and types shared across jobs."""

CUSTOMER = "customer_id"
TRANSACTION = "transaction_id"
EVENT_TIME = "transaction_start_time"
ARRIVAL_TIME = "received_at"
RISK_LABEL = "is_high_risk"
FRAUD_LABEL = "fraud_result"

# Placeholder category used wherever a null has to be counted or encoded.
MISSING = "MISSING"

# Source schema of a payment record, in file column order.
PAYMENT_FIELDS = {
    "transaction_id": "string",
    "batch_id": "string",
    "account_id": "string",
    "subscription_id": "string",
    "customer_id": "string",
    "currency_code": "string",
    "country_code": "bigint",
    "provider_id": "string",
    "product_id": "string",
    "product_category": "string",
    "channel_id": "string",
    "amount": "double",
    "abs_value": "bigint",
    "transaction_start_time": "timestamp_ntz",
    "pricing_strategy": "bigint",
    "fraud_result": "bigint",
}

TIME_COLUMNS = (EVENT_TIME, ARRIVAL_TIME, "requested_at", "scored_at")
MONEY_COLUMNS = ("amount", "abs_value")
CODED_CATEGORIES = ("pricing_strategy", "country_code")
TEXT_CATEGORIES = (
    "currency_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
)

# Customer profile features. Scoring requests use the same columns.
PROFILE_NUMERIC_FEATURES = (
    "value_sum",
    "value_mean",
    "value_std",
    "value_max",
    "hour_mean",
    "hour_std",
    "hour_max",
    "weekday_mean",
    "weekday_max",
    "frequency",
    "recency",
)
PROFILE_CATEGORICAL_FEATURES = (
    "provider_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
    "currency_code",
    "country_code",
)

# Categorical columns that describe a customer's purchasing behaviour.
BEHAVIOUR_CATEGORIES = ("provider_id", "product_category", "channel_id")

RFM_MEASURES = ("recency", "frequency", "monetary")
