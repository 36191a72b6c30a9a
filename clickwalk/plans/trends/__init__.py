"""Named queries that track business metrics over time and across sources."""
