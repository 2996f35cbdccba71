"""Team ratings, and the forecasts and plausibility checks built on them."""
