"""Daily revenue in local time, revenue alerts, and reports on the charges fact table."""
