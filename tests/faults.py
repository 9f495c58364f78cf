"""Fault injection helpers that simulate a Spark application crashing at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from stallmark.sources.catalog import Table


class InjectedFailure(Exception):
    """Raised to simulate a failure in tests."""


@contextmanager
def stopped_at(
    owner: object, function: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure before a call to `owner.function` whose arguments satisfy `when`; the block must raise it."""
    original = getattr(owner, function)

    def maybe_fail(*args):
        if when(*args):
            raise InjectedFailure
        return original(*args)

    with patch.object(owner, function, maybe_fail), pytest.raises(InjectedFailure):
        yield


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def data_files(table: Table, partition: str = "*=*") -> set[Path]:
    """Return the table's data files. Every write uses new file names, so an unchanged set means nothing was written."""
    return set(local_path(table.folder.path).glob(f"{partition}/*.parquet"))
