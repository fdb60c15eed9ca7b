"""Fault injection helpers that simulate a job crash at a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from panelcast.sources import files


class InjectedFailure(Exception):
    """Raised to simulate a crash in a test."""


def fail_before_publish(path_substring: str):
    """Fail after the output for a matching path is staged but before it is published."""
    return _inject_publish_failure(path_substring, after_publishing=False)


def fail_after_publish(path_substring: str):
    """Fail immediately after a matching path is published."""
    return _inject_publish_failure(path_substring, after_publishing=True)


def _inject_publish_failure(path_substring: str, after_publishing: bool):
    original_publishing = files.publishing

    @contextmanager
    def publish_with_failure(spark, path: str) -> Iterator[str]:
        with original_publishing(spark, path) as staging_path:
            yield staging_path
            if path_substring in path and not after_publishing:
                raise InjectedFailure(path)
        if path_substring in path:
            raise InjectedFailure(path)

    return patch.object(files, "publishing", publish_with_failure)
