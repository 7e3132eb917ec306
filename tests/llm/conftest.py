import os

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.frames import BATCH_BYTES_SETTING
from tallyhouse.llm.vocabulary import get_tokenizer_path


@pytest.fixture
def small_batches(setting):
    """Lower the batch size so that even small tables span many Arrow batches."""
    setting(BATCH_BYTES_SETTING, "4096")


@pytest.fixture(scope="session")
def library_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return Tokenizer.from_file(str(get_tokenizer_path()))
