"""Data quality checks for records that an export would drop, misread or send incorrectly."""
