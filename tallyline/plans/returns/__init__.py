"""Returns and the reversal lines that refund them."""
