"""Build and refresh the daily orders mart, and reconcile it against the fact table."""
