"""Writers with all-or-nothing output that are safe to rerun after an interruption."""
