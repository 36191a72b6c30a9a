"""Named queries for meetings, deals and sales calls."""
