"""Named queries for the sessions of known leads."""
