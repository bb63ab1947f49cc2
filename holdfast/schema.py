"""Customer extract schema and the column groups used in the study."""

CUSTOMER_ID = "customer_id"
REQUEST_ID = "request_id"
LABEL = "churn_value"
FEATURES = "features"
STAYER, CHURNER = 0, 1
SEED = 42

# Extract column names and Spark types, in CSV field order.
EXTRACT_COLUMNS = {
    "customer_id": "string",
    "customer_count": "int",
    "country": "string",
    "state_name": "string",
    "city": "string",
    "zip_code": "bigint",
    "lat_long": "string",
    "latitude": "double",
    "longitude": "double",
    "gender": "string",
    "senior_citizen": "string",
    "married": "string",
    "dependents": "string",
    "tenure_months": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn_label": "string",
    "churn_value": "int",
    "churn_score": "int",
    "cltv": "int",
    "churn_reason": "string",
}

# CSV header names corresponding to EXTRACT_COLUMNS.
EXTRACT_HEADER = tuple(
    "CustomerID,Count,Country,State,City,Zip Code,Lat Long,Latitude,Longitude,Gender,"
    "Senior Citizen,Married,Dependents,Tenure Months,Phone Service,Multiple Lines,"
    "Internet Service,Online Security,Online Backup,Device Protection,Tech Support,Streaming TV,"
    "Streaming Movies,Contract,Paperless Billing,Payment Method,Monthly Charges,Total Charges,"
    "Churn Label,Churn Value,Churn Score,CLTV,Churn Reason".split(",")
)

# Placeholders that the source systems use for missing string values.
BLANKS = (" ",)

# Columns that are constant, redundant, or known only after churn (target leakage).
UNUSABLE_COLUMNS = (
    "customer_count",
    "country",
    "state_name",
    "lat_long",
    "churn_label",
    "churn_reason",
)

# Numeric columns stored as strings in the source.
NUMERIC_TEXT_COLUMNS = ("total_charges",)

# Columns excluded from the models because they are highly correlated with a retained feature.
CORRELATED_COLUMNS = (
    "city",
    "latitude",
    "longitude",
    "tenure_months",
    "internet_service",
    "streaming_tv",
    "online_backup",
    "device_protection",
    "tech_support",
)

# Columns to retain when pruning correlated features.
PREFERRED_COLUMNS = (
    "zip_code",
    "monthly_charges",
    "total_charges",
    "streaming_movies",
    "online_security",
)

_ATTRIBUTES = {
    name: "double" if name in NUMERIC_TEXT_COLUMNS else data_type
    for name, data_type in EXTRACT_COLUMNS.items()
    if name not in (CUSTOMER_ID, LABEL, *UNUSABLE_COLUMNS)
}

# Attribute columns of the cleaned customer table.
TEXT_COLUMNS = tuple(
    name for name, data_type in _ATTRIBUTES.items() if data_type == "string"
)
NUMERIC_COLUMNS = tuple(name for name in _ATTRIBUTES if name not in TEXT_COLUMNS)
SEGMENT_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != "city")

# Model inputs: encoded categorical features, followed by quartile-binned continuous features.
CATEGORICAL_FEATURES = tuple(
    name for name in TEXT_COLUMNS if name not in CORRELATED_COLUMNS
)
CONTINUOUS_FEATURES = tuple(
    name for name in NUMERIC_COLUMNS if name not in CORRELATED_COLUMNS
)
MODEL_FEATURES = CATEGORICAL_FEATURES + CONTINUOUS_FEATURES
