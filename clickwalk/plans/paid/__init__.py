"""Named queries for paid traffic and ad campaigns."""
