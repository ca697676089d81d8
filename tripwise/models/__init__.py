"""Delay classification models, hyperparameter tuning and backtesting."""
