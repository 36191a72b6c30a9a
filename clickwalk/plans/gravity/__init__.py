"""Named queries for the Markov model of page transitions."""
