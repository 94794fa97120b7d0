"""Result tables that are written atomically, so an interrupted job can resume."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lonepine.session import run_concurrently
from lonepine.sources.files import SharedPath
from lonepine.sources.scratch import scratch_scope


def write_once(path: SharedPath, build: Callable[[], DataFrame]) -> None:
    """Write the result of ``build`` as Parquet, unless ``path`` already exists.

    Intermediate tables created by ``build`` are deleted after the write.
    """
    if not path.exists():
        staging_path = path.draft()
        with scratch_scope():
            build().write.parquet(str(staging_path))
        path.adopt(staging_path)


class ResultFolder:
    """The output directory of a job run, holding plain Parquet tables and the run's settings.

    A rerun in the same directory keeps the completed tables and writes the missing ones.
    Different settings are rejected because they would produce inconsistent tables.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Mapping[str, Any]):
        self._spark = spark
        self.path = SharedPath(spark, path)
        settings_path = self.path / "settings.json"
        if not settings_path.exists():
            settings_path.write_json(settings)
        elif settings_path.read_json() != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{path} holds a run with other settings; choose a new folder"
            )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table ``name``, first creating it with ``build`` if it does not exist."""
        path = self.path / name
        write_once(path, build)
        return self._spark.read.parquet(str(path))

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Read or build independent tables concurrently and return them by name."""
        tasks = (partial(self.table, name, build) for name, build in builders.items())
        return dict(zip(builders, run_concurrently(self._spark, *tasks)))

    def tables_from(
        self,
        prepare: Callable[[], DataFrame],
        **builders: Callable[[DataFrame], DataFrame],
    ) -> dict[str, DataFrame]:
        """Read or build tables from a shared input, calling ``prepare`` only if any is missing."""
        with scratch_scope():
            df = (
                None
                if all((self.path / name).exists() for name in builders)
                else prepare()
            )
            return self.tables(
                **{name: partial(build, df) for name, build in builders.items()}
            )
