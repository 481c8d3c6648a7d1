import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from flagfall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from flagfall.operators import joins


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_path(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Run a test twice: with broadcast joins enabled, then disabled to force shuffle joins."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
