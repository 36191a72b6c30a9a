"""Named queries that run a full build and return its summary."""
