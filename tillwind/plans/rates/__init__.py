"""Stored exchange rates: the currency gate check, daily time series and table maintenance."""
