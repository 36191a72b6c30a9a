"""Named queries for form submissions and the journeys that precede them."""
