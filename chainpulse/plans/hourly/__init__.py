"""Hourly risk jobs: candles, the labelled hourly dataset, splits, rule-based
baselines, MLlib classifiers and regressors, and their published predictions."""
