"""Forecasting, risk scoring and segmentation models trained on the silver and gold tables."""
