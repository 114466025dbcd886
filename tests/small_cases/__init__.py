"""Small synthetic inputs for each job, with expected results calculated by hand from the job's specification."""

from typing import NamedTuple


class Case(NamedTuple):
    """A test case: input ``tables`` and the ``expected`` output after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"
