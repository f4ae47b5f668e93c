"""The session of the other tests serves here too."""

from tests.conftest import spark  # the fixture

__all__ = ["spark"]
