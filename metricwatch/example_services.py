"""Example in-process ``Service`` implementations for running the enrichment jobs without network access."""

import hashlib
import re
import sys
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle

from metricwatch.functions.formats import LABEL_PREFIX

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_SCHEMA = "word STRING, word_length INT, took BIGINT"


@contextmanager
def reverse_service() -> Iterator[Callable[[str], str]]:
    """Yield a client that reverses the text."""
    yield lambda text: text[::-1]


@contextmanager
def digest_service() -> Iterator[Callable[[str], str]]:
    """Yield a client that returns the text's SHA-256 hex digest."""
    yield lambda text: hashlib.sha256(text.encode()).hexdigest()


@contextmanager
def label_service() -> Iterator[Callable[[str, int], str]]:
    """Yield a client that returns a label built from the line number."""
    yield lambda text, line_number: f"{LABEL_PREFIX}{line_number}"


@contextmanager
def word_service() -> Iterator[Callable[[str], list[tuple]]]:
    """Yield a client that returns one ``WORD_SCHEMA`` record per word: the word, its length and any ``took=`` value."""

    def parse_word(word: str) -> tuple:
        took_match = re.fullmatch("took=([0-9]{1,18})", word)
        return word, len(word), took_match and int(took_match[1])

    yield lambda text: [parse_word(word) for word in re.findall("[^ \t]+", text)]


@contextmanager
def length_service(hangs_above: int = 1000) -> Iterator[Callable[[str], str]]:
    """Yield a client that returns the text's length, blocking until closed if it exceeds ``hangs_above``."""
    closed = threading.Event()

    def get_length(text: str) -> str:
        if len(text) > hangs_above:
            closed.wait()
        return str(len(text))

    try:
        yield get_length
    finally:
        closed.set()
