"""Statistical and ML models of the readings: baselines, trends, forecasts and classifiers."""
