"""Default business parameters, which callers can override."""

# Weekly sales above this per-product quantile are treated as outliers.
CAP_QUANTILE = 0.995

# The baseline forecast is the moving average of this many preceding weeks plus the safety stock.
FORECAST_WINDOW = 4
SAFETY_UNITS = 1.0

# Number of weeks covered by a backtest or an order plan.
HORIZON = 12

# Store-product pairs with data in less than this percentage of weeks are too sparse to forecast.
LOW_COVERAGE_PCT = 10

# Fallbacks for products with no pack size or shelf life in the catalog.
PACK_SIZE = 1
SHELF_LIFE_DAYS = 7

# Size of the full assortment: 20,000 stores times 50 products.
POSSIBLE_PAIRS = 1_000_000
