"""Fault injection helpers that simulate a job crashing at a specific write."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

from skyhex.sources.files import HadoopFileSystem
from skyhex.sources.warehouse import Warehouse

_pending_faults: dict[str, str] = {}


class Stopped(Exception):
    pass


@contextmanager
def stop_before(warehouse: Warehouse, path_part: str) -> Iterator[None]:
    """Fail just before writing a table version or checkpoint whose path contains ``path_part``."""
    _pending_faults[warehouse.root] = path_part
    try:
        yield
    finally:
        del _pending_faults[warehouse.root]


def patch_files_for_fault_injection() -> AbstractContextManager:
    """Return the ``HadoopFileSystem.create_text`` patch that :func:`stop_before` requires."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        for root, path_part in _pending_faults.copy().items():
            if path.startswith(root) and path_part in path.removeprefix(root):
                raise Stopped(path)
        original_create_text(fs, path, text)

    return mock.patch.object(HadoopFileSystem, "create_text", create_text_or_fail)
