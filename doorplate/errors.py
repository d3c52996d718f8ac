"""Exceptions raised when invalid input causes a job to fail."""


class InputError(ValueError):
    """Base exception for input that cannot be processed."""


class InvalidReleaseError(InputError):
    """A release id is not a valid YYYYMMDD date."""


class DeliveryError(InputError):
    """A delivered file is missing, empty or lacks a required column."""


class ArchiveError(InputError):
    """A statistics archive is missing, unreadable or lacks a required total."""
