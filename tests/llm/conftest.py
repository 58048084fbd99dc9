from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(sample_archives) -> str:
    """Return the path to the sample corpus directory."""
    return str(sample_archives / "sf0.01")
