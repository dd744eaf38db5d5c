"""Sales reports and models built on the orders fact table."""
