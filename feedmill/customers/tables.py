"""Table specs for the raw customer data and the customer model."""

from feedmill.quality.checks import not_null
from feedmill.warehouse.spec import MODELS_NAMESPACE, TableSpec

NAMESPACE = "raw_seeds"

_CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
}

RAW_CUSTOMERS = TableSpec(
    NAMESPACE,
    "raw_customers",
    "The records of the customer file, with the active flag as it was typed.",
    columns={**_CUSTOMER_COLUMNS, "is_active": "string"},
)

REJECTED_CUSTOMERS = TableSpec(
    NAMESPACE,
    "rejected_customers",
    "The records whose active flag cannot be read.",
    columns=RAW_CUSTOMERS.columns,
)

_COLUMN_DESCRIPTIONS = {
    "customer_id": "Id of the customer in the customer file.",
    "first_name": "Given name of the customer, as typed.",
    "last_name": "Family name of the customer, as typed.",
    "is_active": "Whether the customer is active; null if the typed flag cannot be read.",
}

CUSTOMER_SUMMARY = TableSpec(
    MODELS_NAMESPACE,
    "customer_summary",
    "One row per customer record, with a boolean active flag.",
    columns={**_CUSTOMER_COLUMNS, "is_active": "boolean"},
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("customer_id"),
)
