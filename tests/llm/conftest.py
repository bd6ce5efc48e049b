"""Shared fixtures for the corpus operator tests."""

import pytest

from gaugeflow.llm.core.frames import broadcast_if_few
from gaugeflow.llm.formatting.tokenizing import TokenizerFile
from gaugeflow.llm.privacy.examples import generate_synthetic_examples
from gaugeflow.llm.privacy.span_model import fit_span_model
from gaugeflow.operators.joins import lookup_join


@pytest.fixture(scope="session")
def tokenizer_file():
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


@pytest.fixture(params=[False, True], ids=["small", "as at scale"])
def at_scale(request, monkeypatch):
    """Run a test twice, the second time as if no join side were small enough to broadcast."""
    if request.param:
        monkeypatch.setattr(broadcast_if_few, "__defaults__", (0,))
        monkeypatch.setattr(lookup_join, "__defaults__", ("inner", 0))
    return request.param
