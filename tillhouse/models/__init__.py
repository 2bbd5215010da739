"""Regression, forecasting and machine learning models built on the order history."""
