"""Helpers for injecting faults and checking which files a job reads or rewrites."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


def list_data_files(*folders: str) -> set[Path]:
    return {file for folder in folders for file in Path(folder).rglob("part-*")}


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Temporarily corrupt the data files in `folders`, so that reading any of them fails."""
    original_contents = {file: file.read_bytes() for file in list_data_files(*folders)}
    assert original_contents, "there is nothing to damage"
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            assert file.exists(), f"{file} was rewritten"
            file.write_bytes(content)


@contextmanager
def failing_after(owner: object, name: str) -> Iterator[None]:
    """Inject a failure right after the first call to the patched function, and assert that the block raises it."""
    original = getattr(owner, name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("lost after writing")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="lost after writing"
    ):
        patch.setattr(owner, name, call_then_fail)
        yield


@contextmanager
def killed_in_swap(table_path: str, *partitions: str) -> Iterator[None]:
    """Fail the first write to a table after deleting `partitions` but before replacing them, and expect the error."""
    original = DataFrameWriter.parquet

    def delete_then_fail(writer, path, *args, **kwargs):
        if path != table_path:
            return original(writer, path, *args, **kwargs)
        for partition in partitions:
            shutil.rmtree(Path(table_path, partition))
        raise OSError("killed in the swap")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="killed in the swap"
    ):
        patch.setattr(DataFrameWriter, "parquet", delete_then_fail)
        yield
