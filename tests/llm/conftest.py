"""Disable Hypothesis deadlines so test results do not depend on machine load."""

from hypothesis import settings

settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")
