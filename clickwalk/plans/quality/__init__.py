"""Named queries that audit the feeds and the reports."""
