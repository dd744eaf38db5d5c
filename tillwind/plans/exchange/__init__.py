"""Data exchange with other systems through CSV, JSON and YAML files and SQL databases."""
