from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
