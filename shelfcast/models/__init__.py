"""Forecasting models fitted per series (NumPy, inside Spark tasks) or pooled (Spark ML)."""
