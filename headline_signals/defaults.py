"""Default job parameters."""

# The news lookback window is three 31-day months, counted back from the request date.
LOOKBACK_MONTHS = 3
DAYS_PER_MONTH = 31
LOOKBACK_DAYS = LOOKBACK_MONTHS * DAYS_PER_MONTH

# Prices are needed from five days before the first headline until one day after the last.
PRICE_DAYS_BEFORE = 5
PRICE_DAYS_AFTER = 1

# A return is FLAT if its absolute value is at most this threshold.
CLASS_THRESHOLD = 0.01

# Minimum headline count for a ticker-day to become a sample, and candidate thresholds to compare.
MIN_ARTICLES = 5
ARTICLE_THRESHOLDS = (1, 2, 3, 5, 7, 10)

# Training settings.
MAX_LEN = 128
EPOCHS = 3
VAL_RATIO = 0.15
TEST_RATIO = 0.15
SEED = 42
