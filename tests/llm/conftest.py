import os

import pytest

from seatledger.llm.encoding import Vocabulary


@pytest.fixture(autouse=True)
def skip_without_tokenizers(monkeypatch):
    def skip(*_, **__):
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")

    if "TOKENIZER_DIR" not in os.environ:
        monkeypatch.setattr(Vocabulary, "named", skip)
