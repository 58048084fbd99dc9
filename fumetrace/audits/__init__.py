"""Data quality audits for records that the report drops, duplicates or uses without validation."""
