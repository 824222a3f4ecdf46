"""The register of trained price models, of which exactly one is active.

The register's rows are immutable numbered versions. A writer reads the newest one, prepares the next
and then creates the file that claims its number, which only one writer can do; the others start over
from the version that got ahead of them. So no run is lost and two are never active at once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from py4j.protocol import Py4JJavaError

FIELDS = (
    "run_id STRING, run_dir STRING, trained_at TIMESTAMP, train_mape DOUBLE, validation_mape DOUBLE, test_mape DOUBLE, "
    "test_rmse DOUBLE, test_r2 DOUBLE, is_active BOOLEAN"
)
#: A new run takes over unless its test error is more than this many times the active one's.
TOLERANCE = 1.1
#: Seconds after which a claimed number without content counts as given up.
PATIENCE = 30


class Registry:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _claims(self) -> list[int]:
        folder = self._path(f"{self.folder}/claims")
        return sorted(int(s.getPath().getName()) for s in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def _content(self, number: int) -> str:
        source = self._files.open(self._path(f"{self.folder}/claims/{number}"))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def _newest(self) -> tuple[int, str | None]:
        """The highest number claimed, and the path of the newest version."""
        claims = self._claims()
        for number in reversed(claims):
            for _ in range(PATIENCE):
                if path := self._content(number):
                    return claims[-1], path
                time.sleep(1)
        return (claims[-1] if claims else 0), None

    def runs(self) -> DataFrame:
        """All registered runs."""
        _, path = self._newest()
        return self.spark.createDataFrame([], FIELDS) if path is None else self.spark.read.schema(FIELDS).parquet(path)

    def active(self) -> dict | None:
        """The active run."""
        row = self.runs().where("is_active").first()
        return row.asDict() if row else None

    def change(self, alter: Callable[[list[dict]], list[dict]]) -> None:
        """Replace the rows by ``alter(rows)``, which runs again if another writer comes first."""
        names = [field.split()[0] for field in FIELDS.split(", ")]
        while True:
            number, path = self._newest()
            rows = [] if path is None else [r.asDict() for r in self.spark.read.schema(FIELDS).parquet(path).collect()]  # a row per training run
            new = f"{self.folder}/versions/{uuid.uuid4().hex}"
            self.spark.createDataFrame([tuple(row[n] for n in names) for row in alter(rows)], FIELDS).coalesce(1).write.parquet(new)
            try:
                claim = self._files.create(self._path(f"{self.folder}/claims/{number + 1}"), False)
            except Py4JJavaError as error:
                if "AlreadyExists" not in str(error.java_exception) and "already exists" not in str(error.java_exception):
                    raise
                continue
            claim.write(bytearray(new.encode()))
            claim.close()
            return

    def register(self, run: dict) -> None:
        """Add a run; it becomes the active one if there is none or if it is not clearly worse."""

        def alter(rows: list[dict]) -> list[dict]:
            others = [r for r in rows if r["run_id"] != run["run_id"]]
            active = next((r for r in others if r["is_active"]), None)
            better = active is None or (run["test_mape"] is not None and run["test_mape"] <= TOLERANCE * active["test_mape"])
            return [{**r, "is_active": r["is_active"] and not better} for r in others] + [{**run, "is_active": better}]

        self.change(alter)
