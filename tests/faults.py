"""Fault injection helpers for simulating a crash at a chosen step and inspecting the files a job wrote."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from lootlens.sources.location import Location


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1):
    """Patch ``owner.method`` to raise from its ``call``-th invocation onward, and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def list_data_files(folder: Location) -> dict[str, set[str]]:
    """Return the Parquet file names in each date partition. Spark gives every file it writes a unique name."""
    return {
        path.name: {file.name for file in path.glob("*.parquet")}
        for path in Path(folder.uri).glob("date=*")
    }


def record_calls(monkeypatch, module, function: str) -> list[tuple]:
    """Spy on ``module.function`` and return a list that collects the arguments of each subsequent call."""
    original, calls = getattr(module, function), []
    monkeypatch.setattr(
        module, function, lambda *args: calls.append(args) or original(*args)
    )
    return calls
