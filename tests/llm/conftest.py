"""Fixtures for the test corpora."""

from collections.abc import Callable
from functools import cache

import pytest

from tests.llm.made_up_corpus import awkward_tables, write_corpus


@pytest.fixture(scope="session")
def corpora(tables, tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that resolves 'awkward', 'empty' or an external corpus to its directory."""
    corpus_factories = {"awkward": awkward_tables, "empty": dict}

    @cache
    def get_corpus_dir(name: str) -> str:
        if name in corpus_factories:
            return write_corpus(
                tmp_path_factory.mktemp(f"{name}_corpus"), corpus_factories[name]()
            )
        return tables(name)

    return get_corpus_dir
