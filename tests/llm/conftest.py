from __future__ import annotations

import os

import pytest

from poolbuy.llm.segments import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(params=["odd_corpus", "sample"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} is not set")
    return os.environ[TOKENIZER_DIR_ENV_VAR]
