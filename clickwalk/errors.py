"""Exceptions that fail a job to prevent it from publishing unreliable results."""


class MissingSettingError(ValueError):
    """A required setting, input or output location was not provided."""


class SchemaError(ValueError):
    """A declared column is missing from an input or has the wrong data type."""


class ConservationError(RuntimeError):
    """Session counts in a funnel or Markov chain, or line counts in a reader, do not reconcile."""


class ConvergenceError(RuntimeError):
    """An iterative solver did not converge within its tolerance."""
