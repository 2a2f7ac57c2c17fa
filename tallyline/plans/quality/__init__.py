"""Data quality checks on the exports, quality trends, and reconciliation of reports to the exports."""
