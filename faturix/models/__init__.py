"""Models fitted on warehouse data: categories, cardholder segments, forecasts, spending habits and businesses."""
