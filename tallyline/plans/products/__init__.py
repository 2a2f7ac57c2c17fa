"""Product analytics: SKU rankings, cost history and market basket analysis."""
