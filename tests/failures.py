"""Fault injection helpers for crashing a job mid-write and inspecting the files it wrote."""

from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from shelfcast.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_during_write(
    table_name: str, table_cls: type[Table] = Table
) -> AbstractContextManager:
    """Patch writes to the named table so that they leave data files but no ``_SUCCESS`` marker, then crash."""
    original_save = table_cls._save

    def save_or_crash(table, writer, directory):
        if Path(table.path).name != table_name:
            return original_save(table, writer, directory)
        original_save(
            table,
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            directory,
        )
        raise SimulatedCrash(directory)

    return patch.object(table_cls, "_save", save_or_crash)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def count_rows_by_file(directory: Path | str) -> dict[Path, int]:
    """Return the row count of each Parquet file under a directory."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("*.parquet")
    }
