"""Exceptions for data and configuration problems, as opposed to Spark failures."""


class PanelcastError(Exception):
    """Base class for panelcast exceptions."""


class MissingInputError(PanelcastError, FileNotFoundError):
    """Raised when a required input table does not exist."""

    def __init__(self, path: str, made_by: str):
        super().__init__(f"No table at {path}. Run {made_by} first.")


class NoDataError(PanelcastError):
    """Raised when an input exists but has too little data for the job to continue."""


class UnseenLabelError(PanelcastError):
    """Raised when a strict encoder encounters a label it was not fitted on."""
