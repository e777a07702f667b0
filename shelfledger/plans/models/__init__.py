"""Forecasts and other models. Feature engineering and training run in Spark; only coefficients are collected."""
