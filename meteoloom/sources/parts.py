"""Tables kept in parts, so that a change rewrites only the parts it touches.

Every part lies in a folder of its own, and a small index table says which.
Changed parts are written to fresh folders first; publishing the new index then
switches all of them at once, while the others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoloom.sources.publish import Warehouse

CITY_PARTS = 64


def by_city(parts: int = CITY_PARTS) -> Column:
    """A part number that all rows of a city share."""
    return F.pmod(F.xxhash64("city"), F.lit(parts)).cast("int")


class PartedTable:
    """Table ``name`` of a warehouse in parts; ``part`` gives a row's part as an integer.

    The index holds one row a part, so ``part`` must have a bounded number of
    values. The same ``part`` must be given whenever the table is opened.
    """

    def __init__(self, wh: Warehouse, name: str, schema: T.StructType, part: Column):
        self.wh, self.name, self.schema, self.part = wh, name, schema, part
        self._index = f"{name}_parts"

    def folders(self) -> dict[int, str]:
        """Where each part that has rows lies."""
        if not self.wh.exists(self._index):
            return {}
        return {row["part"]: row["folder"] for row in self.wh.table(self._index).collect()}

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The parts that ``rows`` belong to."""
        return {row[0] for row in rows.select(self.part).distinct().collect()}

    def read(self, parts: set[int] | None = None) -> DataFrame:
        """Rows of the given parts, or of all."""
        folders = [folder for part, folder in self.folders().items() if parts is None or part in parts]
        if not folders:
            return self.wh.spark.createDataFrame([], self.schema)
        return self.wh.spark.read.schema(self.schema).parquet(*folders)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` shuffled so that each part lies in few tasks; a part much larger than the others is still split."""
        return rows.select(*self.schema.names, self.part.alias("_part")).hint("rebalance", "_part").drop("_part")

    def replace(self, rows: DataFrame, parts: set[int] | None = None, gather: bool = True) -> DataFrame:
        """Put ``rows`` in place of the given parts, or of the whole table, and return the table.

        Rows of any other part are an error, and the table then stays as it was.
        Without ``gather`` the rows are written where they are, one file for
        each part in a task; this saves a shuffle of rows that lie by part already.
        """
        spark, path = self.wh.spark, self.wh.fresh_path(self.name, "parts")
        rows = self.gathered(rows) if gather else rows
        rows.select(*self.schema.names, self.part.alias("_part")).write.partitionBy("_part").parquet(path)
        written = {row[0] for row in spark.read.schema("_part int").parquet(path).distinct().collect()}
        if parts is not None and not written <= parts:
            raise ValueError(f"rows of parts {sorted(written - parts)} are not among those to replace")
        kept = {} if parts is None else {part: folder for part, folder in self.folders().items() if part not in parts}
        index = kept | {part: f"{path}/_part={part}" for part in written}
        self.wh.publish(spark.createDataFrame(sorted(index.items()), "part int, folder string").coalesce(1), self._index)
        return self.read()
