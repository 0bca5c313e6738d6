"""Test that a broadcast tokenizer works on executors without this package installed."""

import subprocess
import sys

import pyarrow as pa

from ledgerflow.llm.pieces import Tokenizer
from ledgerflow.llm.texts import broadcast_with_code
from tests.llm.support import model_path

RUN_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["ledgerflow"] = None
with open(sys.argv[1], "rb") as sent:
    print(pickle.load(sent).encode(pyarrow.array(["some words"])).to_pylist())
"""


def test_broadcast_tokenizer_works_without_package_installed(spark):
    tokenizer = Tokenizer.load(spark, model_path())
    broadcast = broadcast_with_code(spark, tokenizer)
    output = subprocess.check_output(
        [sys.executable, "-c", RUN_WITHOUT_PACKAGE_SCRIPT, broadcast._path], text=True
    )
    assert output.strip() == str(tokenizer.encode(pa.array(["some words"])).to_pylist())
