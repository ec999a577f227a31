"""A stored table whose readers always see one complete version.

The table's content is a list of month folders.  A load writes the months it
changes, and the files it adds, into folders of its own and then replaces the
list in one atomic step; folders of earlier versions stay where they are.  So a
report that was opened before or during a load reads the old version to its
end, and neither waits for the other.  Folders that no list names any more are
left to a retention job.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.plans.store import MonthStore


class VersionedStore(MonthStore):
    """A :class:`MonthStore` that publishes by replacing the list of its month folders."""

    @property
    def version(self) -> str:
        return f"{self.root}/_version.json"

    def _folders(self) -> dict[str, list[int]]:
        """The months that each load's folder holds for the current version."""
        text = self.fs.read_text(self.version)
        return json.loads(text) if text else {}

    def _rows(self, folders: dict[str, list[int]]) -> DataFrame | None:
        parts = [self.spark.read.schema(self.schema).option("basePath", base).parquet(*[self.month_dir(base, m) for m in months])
                 for base, months in folders.items() if months]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self) -> DataFrame:
        rows = self._rows(self._folders())
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def months(self) -> list[int]:
        return sorted({m for months in self._folders().values() for m in months})

    def month_rows(self, months: list[int] | None = None) -> dict[int, int]:
        rows = self._rows({base: [m for m in held if months is None or m in months] for base, held in self._folders().items()})
        return {} if rows is None else {r[0]: r[1] for r in rows.groupBy(self.partition).count().collect()}

    def adopt(self, df: DataFrame, cluster: bool = True) -> None:
        super().adopt(df, cluster)
        self.fs.write_text(self.version, json.dumps({self.data: MonthStore.months(self)}))

    def month_moves(self, work: str, staged: str, replaced=()) -> tuple[list[list[str]], list[int]]:
        """The folders that the new version leaves out, each with its base; no file is moved."""
        out = [[self.month_dir(base, m), base] for base, held in self._folders().items() for m in held if m in replaced]
        return out, sorted({*replaced, *self._staged_months(staged)})

    def _staged_months(self, staged: str) -> list[int]:
        prefix = f"{self.partition}="
        return [int(n[len(prefix):]) for n in self.fs.children(staged) if n.startswith(prefix)]

    def begin_publish(self, run_id: str, kind: str, work: str, moves=(), months=(), marker=None, markers=None) -> dict:
        """Write the journal of a publish, whose last step replaces the list of folders.  A swap leaves out all old ones."""
        gone, staged = {folder for folder, _ in moves}, f"{work}/staged"
        folders = {} if kind == "swap" else {
            base: [m for m in held if self.month_dir(base, m) not in gone] for base, held in self._folders().items()}
        folders[staged] = self._staged_months(staged)
        version = json.dumps({base: held for base, held in folders.items() if held})
        steps = [*(markers or []), *([marker] if marker else []), (self.version, version)]
        return super().begin_publish(run_id, "version", work, months=months, markers=steps)

    def cleanup(self, work: str) -> None:
        """Remove the staged snapshot; the staged months are part of the table now."""
        self.fs.delete(f"{work}/snapshot")
