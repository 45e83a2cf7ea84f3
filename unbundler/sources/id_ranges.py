"""Give out ids of a table in ranges, without reading the table to find the largest one.

Beside the table lies a folder of empty files, each named after the last id of a range and the run that took it. The
largest name is the table's high-water mark. A range counts as taken once its file exists, so it stays taken when the run
stops, and the run gets the same range again when it is repeated. Only one run may take ids at a time (see ``publishing``).
Whoever adds lines with ids of their own by other means than this package deletes the folder; the table is then read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from unbundler.sources.sinks import file_names, write_marker


def _marks(spark: SparkSession, table: str) -> dict[str, tuple[int, int]]:
    """First and last id of the range of each run."""
    names = [name.split("-", 2) for name in file_names(spark, f"{table.rstrip('/')}.ids")]
    return {run: (int(first), int(last)) for first, last, run in names}


def _mark(spark: SparkSession, table: str, first: int, last: int, run_id: str) -> None:
    write_marker(spark, f"{table.rstrip('/')}.ids/{first}-{last}-{run_id}")


def reserve_ids(spark: SparkSession, table: str, count: int, run_id: str, largest: Callable[[], int]) -> int:
    """The first of ``count`` ids that no line of ``table`` has; ``largest`` reads the largest one where no mark is kept yet."""
    marks = _marks(spark, table)
    if run_id in marks and marks[run_id][1] - marks[run_id][0] + 1 >= count:
        return marks[run_id][0]
    first = (max(last for _, last in marks.values()) if marks else max(0, largest())) + 1
    _mark(spark, table, first, first + count - 1, run_id)
    return first


def keep_above(spark: SparkSession, table: str, largest: int, run_id: str) -> None:
    """Raise the mark of ``table`` to ``largest``, the largest id of lines that are about to be loaded.

    Without a mark nothing is written: the next run that needs ids reads the table.
    """
    marks = _marks(spark, table)
    if marks and largest > max(last for _, last in marks.values()):
        _mark(spark, table, largest, largest, f"load-{run_id}-{largest}")
