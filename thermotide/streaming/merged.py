"""Summaries that a stream keeps current by merging each micro-batch into stored ones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from thermotide.sources.store import Folder, TableStore


@dataclass(frozen=True)
class MergedSummary:
    """``foreachBatch`` sink for a table of summaries that can be merged, such as sums and maxima.

    ``summarise`` turns rows of the stream into summaries with a column ``part``;
    ``merge`` turns summaries, several for a key, into one for each key.  A
    micro-batch rewrites only the parts that it has rows for, and is noted in the
    store in the same step: one that comes again after a failure changes nothing.
    """

    root: str
    table: str
    schema: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, self.root)
        noted = store.folders("micro-batch")
        if noted and int(noted[0].run) >= batch_id:
            return
        new = store.write(self.summarise(batch), "arrived")
        known = store.folders(self.table, {f.part for f in new})
        schema = f"{self.schema}, part string"
        both = store.read_folders(new, "arrived", schema).unionByName(store.read_folders(known, self.table, schema))
        written = store.write(self.merge(both).hint("rebalance", "part"), self.table) if new else []
        store.publish(add=[*written, Folder("micro-batch", "last", str(batch_id))], drop=[*known, *noted])

    def read(self, spark) -> DataFrame:
        return TableStore(spark, self.root).read(self.table, self.schema)
