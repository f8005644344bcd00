"""Functions that tasks run must not need the package where they run."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tidewater.llm import conversation_trie, html_text, packing, periodic_runs, repeated_passages


@pytest.mark.parametrize("function", [
    packing._pack(packing.default_tokenizer(), 1, 64, True), periodic_runs._find(12), repeated_passages._mark(200),
    repeated_passages._compare(200), conversation_trie._products, html_text.extract_text], ids=str)
def test_functions_load_without_the_package(function):
    code = "import pickle, sys; f = pickle.load(sys.stdin.buffer); assert 'tidewater' not in sys.modules, f"
    subprocess.run([sys.executable, "-I", "-c", code], input=cloudpickle.dumps(function), cwd="/", check=True)
