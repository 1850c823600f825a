"""Column names, column groups and the declared schemas of the bank's tables."""

KEY = "customer_id"
LABEL = "exited"

# Customer attributes, in export order.
ATTRIBUTE_TYPES = {
    "surname": "string",
    "credit_score": "int",
    "geography": "string",
    "gender": "string",
    "age": "int",
    "tenure": "int",
    "balance": "double",
    "num_of_products": "int",
    "has_cr_card": "int",
    "is_active_member": "int",
    "estimated_salary": "double",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
TEXT_ATTRIBUTES = ("surname", "geography", "gender")
FLAG_ATTRIBUTES = ("has_cr_card", "is_active_member")
NUMERIC_ATTRIBUTES = (
    "credit_score",
    "age",
    "tenure",
    "balance",
    "num_of_products",
    "estimated_salary",
)

# Model input features, in feature vector order.
DERIVED_FEATURES = (
    "bal_per_product",
    "bal_by_est_salary",
    "tenure_age_ratio",
    "age_surname_enc",
)
CONTINUOUS_FEATURES = (*NUMERIC_ATTRIBUTES, "surname_enc", *DERIVED_FEATURES)
COUNTRY_FEATURES = {
    "country_france": "France",
    "country_germany": "Germany",
    "country_spain": "Spain",
}
MODEL_FEATURES = (
    *CONTINUOUS_FEATURES,
    "gender_code",
    *FLAG_ATTRIBUTES,
    *COUNTRY_FEATURES,
)

# Continuous features that are scaled before computing distances between customers.
DISTANCE_SCALED_FEATURES = (
    "credit_score",
    "age",
    "balance",
    "estimated_salary",
    *DERIVED_FEATURES,
)

# Maps each retired model to the column containing its logged probabilities.
LOGGED_SCORES = {
    "unweighted": "p_unweighted",
    "balanced": "p_balanced",
    "partial": "p_partial",
}
DEPLOYED_SCORE_COLUMN = "p_partial"

# Customers are predicted to churn above DECISION_THRESHOLD and reported above REPORT_THRESHOLD.
DECISION_THRESHOLD = 0.45
REPORT_THRESHOLD = 0.70

CUSTOMER_TYPES = {KEY: "bigint", "row_no": "bigint", **ATTRIBUTE_TYPES, LABEL: "int"}

TABLE_TYPES = {
    "bank_customers": CUSTOMER_TYPES,
    "holdout_customers": CUSTOMER_TYPES,
    "extract_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "customer_feed": {
        "update_id": "bigint",
        KEY: "bigint",
        "as_of": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **ATTRIBUTE_TYPES,
    },
    "past_scores": {
        KEY: "bigint",
        "scored_at": "timestamp_ntz",
        **dict.fromkeys(LOGGED_SCORES.values(), "double"),
    },
    "saved_trees": {
        "node_id": "bigint",
        "tree_id": "bigint",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "null_left": "boolean",
        "left_id": "bigint",
        "right_id": "bigint",
        "leaf_value": "double",
        "cover": "bigint",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
