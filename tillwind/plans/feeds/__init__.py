"""Quote and forecast feeds: requests, validation, loading and monitoring."""
