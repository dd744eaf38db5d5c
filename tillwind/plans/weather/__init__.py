"""Analysis of stored weather data: readings, forecasts and forecast accuracy."""
