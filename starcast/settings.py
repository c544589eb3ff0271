"""Default parameters of the rating study."""

# Valid rating range (inclusive).
MIN_RATING = 0.5
MAX_RATING = 5.0

# Data preparation keeps years after the cutoff and genre labels above either frequency threshold.
CUTOFF_YEAR = 1998
FREQUENT_LABEL_ROWS = 100_000
FREQUENT_LABEL_PERCENT = 1

# Exploratory analysis charts.
ITEM_HISTOGRAM_BINS = 10
USER_HISTOGRAM_BINS = 20
TREND_SPAN = 0.75

# Changepoint detection: required reduction in squared error per changepoint, and minimum segment length.
ERA_CHANGEPOINT_PENALTY = 50.0
ERA_MIN_MONTHS = 12

# An inactivity gap longer than this ends a user session.
SESSION_GAP_SECONDS = 1_800

# Train/test split and cross-validation.
TEST_PERCENT = 20
SPLIT_SEED = 123
FOLDS = 5

# Bias model: default shrinkage and hyperparameter grids.
SHRINKAGE = 5.0
SHRINKAGE_GRID = tuple(step / 10 for step in range(101))
SE_THRESHOLD_GRID = tuple(step / 10 for step in range(11))

# Matrix factorization: defaults and hyperparameter grids.
FACTOR_DIMS = 20
FACTOR_L2 = 0.1
FACTOR_PASSES = 30
FACTOR_SEED = 1
# A lasso penalty slows convergence because the factors keep rotating towards a sparse basis.
FACTOR_LASSO_PASSES = 60
FACTOR_DIMS_GRID = (20, 30)
FACTOR_L2_GRID = (0.01, 0.1)
FACTOR_L1_GRID = (0.0, 0.1)
LEARNING_RATE_GRID = (0.01, 0.1)
FACTOR_TUNING_PASSES = 10

# Acceptance threshold: a model's RMSE must be below this value.
TARGET_RMSE = 0.8649

# Length of recommendation and neighbour lists.
TOP_K = 10

# Scores equal to this many decimal places are ties, so floating-point summation order cannot affect rankings.
TIE_DECIMALS = 9
