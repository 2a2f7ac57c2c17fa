"""Customer analytics: customer value, repeat purchase behavior and linked accounts."""
