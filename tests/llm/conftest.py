import pytest


@pytest.fixture
def as_if_large(monkeypatch):
    """Set the broadcast threshold to zero to force the salted joins used for large corpora."""
    monkeypatch.setattr("tidemark.llm.staging._BROADCAST_BYTES", 0)
