"""Run large test sessions in parallel worker processes, since a Spark job on tiny tables leaves most cores idle.

Each worker collects the same tests, claims the next unclaimed file, and sends its reports to the parent process.
"""

import json
import os
import subprocess
import sys
import tempfile
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain, groupby, pairwise
from pathlib import Path
from queue import SimpleQueue
from threading import Thread

import pytest

_MIN_FILES = 8
# Schedule the slowest files first so they do not become stragglers.
_PRIORITY_FILES = (
    "test_expected_results.py",
    "test_daily_runs.py",
    "test_scheduled_run.py",
    "test_incremental.py",
)


def add_options(parser: pytest.Parser) -> None:
    parser.addoption(
        "--workers",
        type=int,
        default=min(os.cpu_count() // 2, 4),
        help="processes for a large run",
    )
    parser.addoption(
        "--claims", help="internal: the folder in which workers claim files"
    )
    parser.addoption(
        "--reports", type=int, help="internal: the pipe to which a worker reports"
    )


def run(session: pytest.Session) -> bool | None:
    """Run the session as a worker or supervisor, or return None to fall back to pytest's default test loop."""
    options = session.config.option
    files = {item.path for item in session.items}
    if options.claims:
        return _run_worker(session)
    if (
        options.workers > 1
        and len(files) >= _MIN_FILES
        and not (options.collectonly or session.testsfailed)
    ):
        return _supervise_workers(session)
    return None


class _Reporter:
    def __init__(self, config: pytest.Config):
        self._config = config
        self._pipe = open(config.option.reports, "w")
        os.set_inheritable(config.option.reports, False)

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        data = self._config.hook.pytest_report_to_serializable(
            config=self._config, report=report
        )
        print(json.dumps(data, default=str), file=self._pipe, flush=True)


def _claim_test_items(session: pytest.Session) -> Iterator[pytest.Item]:
    sorted_items = sorted(
        session.items, key=lambda item: item.path.name not in _PRIORITY_FILES
    )
    for file_index, (_, items) in enumerate(
        groupby(sorted_items, lambda item: item.path)
    ):
        with suppress(FileExistsError):
            Path(session.config.option.claims, str(file_index)).touch(exist_ok=False)
            yield from items


def _run_worker(session: pytest.Session) -> bool:
    session.config.pluginmanager.register(_Reporter(session.config))
    for item, next_item in pairwise(chain(_claim_test_items(session), [None])):
        item.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
    return True


def _start_worker(
    config: pytest.Config, claims_dir: str, worker_id: int, report_queue: SimpleQueue
) -> subprocess.Popen:
    def forward_reports() -> None:
        with open(read_fd) as pipe:
            for line in chain(pipe, [None]):
                report_queue.put(line)

    read_fd, write_fd = os.pipe()
    worker_args = [
        f"--claims={claims_dir}",
        f"--reports={write_fd}",
        f"--basetemp={claims_dir}/worker{worker_id}",
        "-pno:cacheprovider",
    ]
    command = [
        sys.executable,
        "-m",
        "pytest",
        *config.invocation_params.args,
        *worker_args,
    ]
    worker = subprocess.Popen(
        command,
        stdout=subprocess.DEVNULL,
        pass_fds=[write_fd],
        cwd=config.invocation_params.dir,
    )
    os.close(write_fd)
    Thread(target=forward_reports, daemon=True).start()
    return worker


def _supervise_workers(session: pytest.Session) -> bool:
    config = session.config
    report_queue = SimpleQueue()
    finished_count = 0
    with tempfile.TemporaryDirectory(ignore_cleanup_errors=True) as claims_dir:
        workers = [
            _start_worker(config, claims_dir, worker_id, report_queue)
            for worker_id in range(config.option.workers)
        ]
        try:
            for line in chain.from_iterable(
                iter(report_queue.get, None) for _ in workers
            ):
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=json.loads(line)
                )
                config.hook.pytest_runtest_logreport(report=report)
                finished_count += report.when == "teardown"
                if session.shouldfail:
                    raise session.Failed(session.shouldfail)
        finally:
            for worker in workers:
                worker.terminate()
                worker.wait()
    if finished_count < len(session.items):
        pytest.exit(
            f"a worker ended early: only {finished_count} of {len(session.items)} tests ran",
            returncode=1,
        )
    return True
