"""Fixtures for the sample corpus, tokenizer files and task serialization checks."""

import os
import pickle
import subprocess
import sys
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.serializers import CloudPickleSerializer

from fleetsieve.llm.sentence_pieces import DEFAULT_MODEL
from fleetsieve.llm.token_files import DEFAULT_TOKENIZER

LOAD_TASKS_SCRIPT = """
import pickle, sys
import pyspark.core.broadcast

sys.modules["fleetsieve"] = None
# Broadcasts reach only real workers, so here each stays a number.
pyspark.core.broadcast._from_id = int
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture
def executors_without_the_package(monkeypatch):
    """Check that tasks can be unpickled without the package.

    The test workers can import it, so load the tasks in a subprocess that blocks the import.
    """
    original_dumps = CloudPickleSerializer.dumps
    payloads = []

    def recording_dumps(serializer, task):
        payloads.append(original_dumps(serializer, task))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
    yield
    subprocess.run(
        [sys.executable, "-c", LOAD_TASKS_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )


@pytest.fixture(scope="session")
def corpus(open_tables):
    return open_tables("sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return [(row["doc_id"], row["text"]) for row in corpus.rows("documents")]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def piece_library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / DEFAULT_MODEL)
    )


@pytest.fixture(scope="session")
def byte_library(tokenizer_dir):
    return tokenizers.Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
