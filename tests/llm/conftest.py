"""Fixtures for the corpus operators."""

import pytest

from heftcast.operators import joins


@pytest.fixture
def nothing_broadcast(monkeypatch):
    """Disable size-based broadcast joins to simulate a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
