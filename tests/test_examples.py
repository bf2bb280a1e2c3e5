"""Jobs on a handful of made-up rows, against results worked out by hand.

The selected cases run a few at a time, each in a session of its own, and each test waits for its case.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plumbline.jobs.catalog import all_jobs
from tests.awkward import write_tables
from tests.examples import history, intake, loads, orders, rate_book, records, releases
from tests.support import assert_same_rows, collect_sorted

JOBS = all_jobs()
EXAMPLES = {
    module.__name__.rpartition(".")[2]: module
    for module in (records, history, intake, loads, orders, releases, rate_book)
}
CASES = [
    (example, name) for example, module in EXAMPLES.items() for name in module.EXPECTED
]


@pytest.fixture(scope="module")
def results(
    request, spark, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    folders = {
        name: write_tables(tmp_path_factory.mktemp(name), module.TABLES)
        for name, module in EXAMPLES.items()
    }

    def run(example: str, name: str) -> list[tuple]:
        condition, _ = EXAMPLES[example].EXPECTED[name]
        return collect_sorted(
            JOBS[name](spark.newSession(), folders[example]).where(condition)
        )

    test = test_job_gives_the_rows_worked_out_by_hand.__name__
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {(case["example"], case["name"]): pool.submit(run, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("example", "name"), CASES)
def test_job_gives_the_rows_worked_out_by_hand(results, example, name):
    _, expected = EXAMPLES[example].EXPECTED[name]
    assert_same_rows(results[example, name].result(), expected)
