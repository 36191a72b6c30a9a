"""Named queries that fit and apply the propensity models."""
