"""Table schemas and column groups shared across jobs."""

SERIES_KEYS = ("store_nbr", "family")
SERIES_MONTH_KEYS = (*SERIES_KEYS, "month")
STORE_ATTRIBUTES = ("city", "state", "store_type", "cluster")

LABEL = "sales"
LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOW_SIZES = (3, 6)
HORIZON_MONTHS = 6

HISTORY_COLUMNS = (
    *(f"sales_lag_{lag}" for lag in LAGS),
    *(f"sales_roll_{size}" for size in ROLLING_WINDOW_SIZES),
)
MODEL_INPUTS = ("oil_price", "holiday_count", "month_of_year", *HISTORY_COLUMNS)
CONTEXT_COLUMNS = (
    *SERIES_MONTH_KEYS,
    LABEL,
    *STORE_ATTRIBUTES,
    "oil_price",
    "holiday_count",
    "transactions",
)
FEATURE_COLUMNS = (*CONTEXT_COLUMNS, "month_of_year", "year", *HISTORY_COLUMNS)

# Dates and amounts are ingested as strings and parsed during cleaning.
INPUT_SCHEMAS = {
    "daily_sales": (
        "id bigint, date string, store_nbr bigint, family string, sales string, onpromotion string"
    ),
    "stores": "store_nbr bigint, city string, state string, type string, cluster string",
    "oil_quotes": "date string, dcoilwtico string",
    "holiday_events": (
        "date string, type string, locale string, locale_name string, description string, "
        "transferred string"
    ),
    "daily_transactions": "date string, store_nbr bigint, transactions string",
    "sales_files": "file_id bigint, file_name string, content string",
    "sales_revisions": (
        "revision_id bigint, date string, store_nbr bigint, family string, sales string, "
        "onpromotion string, received_at timestamp"
    ),
    "tuning_trials": (
        "trial_id bigint, study string, trial int, "
        "params array<struct<name: string, value: double>>, rmse double"
    ),
    "loss_logs": "run_id bigint, history string",
}

METRICS_SCHEMA = "model string, rmse double"
