"""Default settings for the analysis. Operators accept each of them as a parameter."""

# A bar is an up-move if its return is above this. Smaller gains are treated as noise.
UP_THRESHOLD = 0.0025

# A probability above PREDICTION_CUTOFF predicts UP; one above ENTRY_CUTOFF opens a long position.
PREDICTION_CUTOFF = 0.5
ENTRY_CUTOFF = 0.6

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("Down/Sideways", "Up")

# Model input columns, in feature vector order.
FEATURES = (
    "ma5",
    "ma10",
    "ma20",
    "ma50",
    "hl_ratio",
    "rsi",
    "macd_signal",
    "macd_hist",
    "macd_diff",
    "vol_ratio",
    "vol_change",
    "volatility",
    "atr",
    "mom10",
    "mom20",
    "lag1",
    "lag2",
    "lag3",
    "lag5",
)

# Additional candidates for feature selection, not used by the default model.
EXTRA_FEATURES = (
    "hc_ratio",
    "price_pos",
    "co_ratio",
    "bb_pct_b",
    "mom5",
    "macd_line",
    "bb_width",
    "bb_distance",
)
CANDIDATE_FEATURES = FEATURES + EXTRA_FEATURES

# Fraction of dates used for training, and the number of walk-forward folds.
TRAIN_FRACTION = 0.8
N_FOLDS = 5

# Boosting hyperparameters for grid search.
PARAM_GRID = {
    "learning_rate": (0.01, 0.05, 0.1),
    "max_depth": (3, 5, 7),
    "n_estimators": (100, 200),
    "subsample": (0.8, 1.0),
}

# Feature selection thresholds.
MIN_VARIANCE = 0.0001
MIN_CORRELATION = 0.02
REDUNDANCY_THRESHOLD = 0.95
CUMULATIVE_IMPORTANCE_THRESHOLD = 0.95

# Sizes of the chart tables.
TAIL_ROWS = 100
HISTOGRAM_BINS = 30
