import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to the sample corpus directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
