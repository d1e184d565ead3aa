"""Price feed constants and business thresholds shared across jobs."""

from datetime import date

MARKET = "market_id"

# Division codes with special handling. The overall index comes from the source and is never computed.
OVERALL = "overall"
FOOD = "01"
TRANSPORT = "07"

# Series types in the fuel price feed. A row with no series type is treated as a price level.
LEVEL = "level"
WEEKLY_CHANGE = "change_weekly"

# Map each fuel's source field to its warehouse column and chart label.
FUEL_COLUMNS = {"ron95": "ron95_rm", "ron97": "ron97_rm", "diesel": "diesel_rm"}
FUEL_LABELS = {"ron95": "RON95", "ron97": "RON97", "diesel": "Diesel"}

# Only market-priced fuels are range-checked. The RON95 price is regulated.
CHECKED_FUEL_COLUMNS = {"ron97": "ron97_rm", "diesel": "diesel_rm"}

# Valid ranges (inclusive). The upper price bound allows for unsubsidised diesel.
INDEX_RANGE = (10.0, 500.0)
PRICE_RANGE = (1.0, 8.0)
MAX_ABS_YOY = 40.0

# Lag, in readings, used to compute year-over-year change.
READINGS_PER_YEAR = 12

# Start date for headline inflation reporting.
HISTORY_START = date(2015, 1, 1)

# A series is fresh if it has data on or after this date.
FRESH_SINCE = date(2026, 1, 1)
