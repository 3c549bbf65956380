"""A pytest plugin that runs tests in a thread pool, because small Spark jobs mostly wait.

An initial unreported pass sets up each test and submits it to the pool. The regular pass then only
waits for each result, so function-scoped fixtures must not require teardown. Tests that patch
global state or capture output run serially at the end. Set ``TEST_THREADS=1`` to disable.
"""

from __future__ import annotations

import inspect
import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from _pytest.runner import runtestprotocol


def _requires_serial_execution(item: pytest.Function) -> bool:
    return bool({"monkeypatch", "capsys"} & set(item.fixturenames))


class ParallelTestPlugin:
    def __init__(self, num_threads: int):
        # With the default interval, every JVM call waits 5 ms while a CPU-bound test holds the GIL.
        sys.setswitchinterval(0.0002)
        self._pool = ThreadPoolExecutor(num_threads)
        self._started: dict[pytest.Function, Future] = {}
        self._is_starting = False

    def pytest_collection_modifyitems(self, items: list[pytest.Function]) -> None:
        items.sort(key=_requires_serial_execution)

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> None:
        if session.config.option.collectonly or session.testsfailed:
            return
        self._is_starting = True
        for item in session.items:
            if not _requires_serial_execution(item):
                # Passing the session as nextitem keeps only session-scoped fixtures alive.
                runtestprotocol(item, log=False, nextitem=session)
        self._is_starting = False

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if self._is_starting:
            param_names = inspect.signature(pyfuncitem.obj).parameters
            kwargs = {name: pyfuncitem.funcargs[name] for name in param_names}
            self._started[pyfuncitem] = self._pool.submit(pyfuncitem.obj, **kwargs)
        elif pyfuncitem in self._started:
            self._started.pop(pyfuncitem).result()
        else:
            return None
        return True

    @pytest.hookimpl(tryfirst=True)
    def pytest_sessionfinish(self) -> None:
        self._pool.shutdown(cancel_futures=True)
