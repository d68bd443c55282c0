"""Estimation and forecasting models fitted across time series."""
