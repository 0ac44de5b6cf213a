"""DataFrame -> DataFrame operators of the forecasting batch."""
