"""Named queries on all traffic of the marketing site."""
