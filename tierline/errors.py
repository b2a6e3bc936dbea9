"""Exceptions raised when a job cannot run or publish its output."""


class TierlineError(Exception):
    """Base class for all errors raised explicitly by this library."""


class UnknownCampaignError(TierlineError):
    """No campaign matches the given ID or code, or none is active at the given time."""


class SourceSchemaError(TierlineError):
    """A source table does not match its declared schema."""


class ConstraintViolationError(TierlineError):
    """The state that a run was about to publish violates a constraint."""


class MissingStateError(TierlineError):
    """A required table has not been published at the given location."""


class StaleRunError(TierlineError):
    """Another run has published concurrently, or has already processed a later timestamp."""
