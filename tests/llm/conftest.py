import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def one_thread_per_task():
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
