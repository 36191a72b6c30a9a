"""Named queries for visits by identified companies."""
