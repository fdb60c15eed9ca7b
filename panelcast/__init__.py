"""Prepare, profile and forecast daily sales per store and product family on Apache Spark."""

from panelcast.errors import FeatureMismatchError, InputError
from panelcast.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "FeatureMismatchError", "InputError", "Settings"]
