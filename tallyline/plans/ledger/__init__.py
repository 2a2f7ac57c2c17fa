"""Transforms raw order lines into the ledger of signed amounts and flags used by all downstream jobs."""
