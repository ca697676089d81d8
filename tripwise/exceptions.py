"""Exceptions raised by tripwise jobs."""


class TripwiseError(Exception):
    """Base class for all data errors raised by this package."""


class InputError(TripwiseError):
    """The input is missing, lacks a required column or has too little data for the job."""


class ValidationError(TripwiseError):
    """A result violates an invariant that downstream stages rely on and must not be used."""


class RunStopped(TripwiseError):
    """A staged run was stopped on request. Rerunning it completes the remaining stages."""
