"""Column names and defaults shared by all jobs."""

# Learner indicators and interventions. Interventions are ordered from most to least significant class code bit.
INDICATORS = tuple(f"i{index}" for index in range(1, 12))
INTERVENTIONS = ("Peer-Work", "Reflection", "Additional-Resources", "Reminders")
LABEL_COLUMNS = ("peer_work", "reflection", "additional_resources", "reminders")
EXPORT_COLUMNS = (*INDICATORS, *INTERVENTIONS)
N_CODES = 2 ** len(INTERVENTIONS)
# Some courses export two additional indicators.
WIDE_INDICATORS = 13

# Housing regression columns.
HOUSING_FEATURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
)
HOUSING_TARGET = "median_house_value"
HOUSING_COLUMNS = (*HOUSING_FEATURES, HOUSING_TARGET)

# Activity sequence dimensions.
STEP_WIDTH = 4
SEQUENCE_STEPS = 12
SEQUENCE_CLASSES = 4
SEQUENCE_BATCH_SIZE = 32

# Train/test split and cross-validation defaults.
SEED = 42
TRAIN_FRACTION = 0.8
N_FOLDS = 5

# Model release and serving defaults.
GATE_THRESHOLD = 0.75
MODEL_GROUP = "interventions"
SERVED_VERSION = 8
APPROVED = "Approved"
APPROVAL_STATUSES = (APPROVED, "Rejected", "PendingManualApproval")
REQUEST_TYPE = "text/csv"
RESPONSE_TYPE = "application/json"


def export_columns(n_indicators: int) -> tuple[str, ...]:
    """Return the column names of an export with ``n_indicators`` indicators."""
    return *(f"i{index}" for index in range(1, n_indicators + 1)), *INTERVENTIONS
