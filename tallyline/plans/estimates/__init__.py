"""Sketch- and sample-based estimates for metrics whose exact value does not justify a full shuffle."""
