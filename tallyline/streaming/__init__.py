"""Structured Streaming jobs that process exports as they arrive.

Order streams run in two stages. The first deduplicates order lines and appends them to a table; the
second reads that table as a stream and incrementally updates a result. One deduplication stage can
feed any number of downstream stages, so the state that tracks every line ID is stored only once.

No watermarks are used: duplicates, returns and late lines are handled however late they arrive.
"""
