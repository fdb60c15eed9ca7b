"""Exceptions for errors that the user can fix."""


class InputError(ValueError):
    """An input is missing a column, contains an unparseable value or is invalid for the job."""


class FeatureMismatchError(ValueError):
    """The input features do not match those the model was fitted on."""
