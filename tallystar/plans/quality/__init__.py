"""Data quality: landed file audits, staged row validation and load reconciliation."""
