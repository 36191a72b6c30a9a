"""Named queries computed from mergeable sketches."""
