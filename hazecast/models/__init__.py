"""Fitting, saving and applying the forecasting models."""
