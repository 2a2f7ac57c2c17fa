"""Payouts, month-end close and margin analysis."""
