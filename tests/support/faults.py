"""Fault injection helpers that simulate a node failure partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from tracklake.sources.folder import Folder

_publish = Folder.publish


def fail_before_publish(name_substring: str) -> AbstractContextManager:
    """Inject and expect a failure between writing and publishing a folder whose name contains `name_substring`."""
    return _inject_publish_failure(
        name_substring,
        lambda folder, name, write: _publish(
            folder, name, lambda path: (write(path), _raise_injected_failure())
        ),
    )


def fail_after_publish(name_substring: str) -> AbstractContextManager:
    """Inject and expect a failure immediately after publishing a folder whose name contains `name_substring`."""
    return _inject_publish_failure(
        name_substring,
        lambda folder, name, write: (
            _publish(folder, name, write),
            _raise_injected_failure(),
        ),
    )


@contextmanager
def _inject_publish_failure(
    name_substring: str, failing_publish: Callable
) -> Iterator[None]:
    def patched_publish(
        folder: Folder, name: str, write: Callable[[str], None]
    ) -> None:
        (failing_publish if name_substring in name else _publish)(folder, name, write)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(Folder, "publish", patched_publish)
        yield


def _raise_injected_failure() -> None:
    raise RuntimeError("stopped on purpose")
