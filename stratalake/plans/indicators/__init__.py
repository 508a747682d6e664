"""Annual economic indicators: star schema, data marts and time series reports."""
