"""Serving layer for the sales dashboard: metrics, chart data and exports."""
