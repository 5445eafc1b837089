"""Exceptions raised when a job fails because of its data or the state of its output folder."""


class PlanningError(Exception):
    """Base class for errors raised by this package."""


class DataQualityError(PlanningError):
    """Raised when rows violate an enforced data quality rule."""


class NotEnoughHistoryError(PlanningError):
    """Raised when the demand history is too short for a train/test split or for training."""


class MissingOutputError(PlanningError):
    """Raised when a job needs the output of an upstream job that has not completed."""
