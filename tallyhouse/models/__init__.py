"""Statistical models fitted to the accounting data: forecasts, estimates and scores."""

from tallyhouse.functions.periods import Period

# Default train/test split: models train on earlier months and are evaluated from this month onwards.
HOLDOUT_START = Period(2023, 7)
