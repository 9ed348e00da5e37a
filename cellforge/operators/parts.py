"""Entries dealt out once, so that they never move again to meet their cells and genes.

Each study's cells fall into parts of about as many entries. A part's entries go to one task, and so do its cells and a copy of the
study's genes, both far fewer than the entries. Joins and aggregates whose keys include dataset_id and ``part`` then stay within the
tasks, however many entries and genes there are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.columns import CELL_KEY, ENTRY_KEY, GENE_KEY
from cellforge.session import shuffle_partitions, stage_table

TASK_ENTRIES = 1_000_000  # entries that a task gets, so that tasks don't grow with the tables
PARTS_A_TASK = 8  # parts are smaller than that, which evens the tasks out
PART_CELL = [*CELL_KEY, "part"]
PART_GENE = [*GENE_KEY, "part"]


class Parts:
    """How the cells of ``entries`` are dealt out to tasks."""

    def __init__(self, entries: DataFrame, task_entries: int | None = None):
        self.all_entries, self.task_entries = entries, task_entries or TASK_ENTRIES
        # Otherwise Spark moves both sides of a join again unless they were dealt out by all of its keys.
        entries.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")

    @cached_property
    def sizes(self) -> DataFrame:
        """Every study's number of parts, one small row a study."""
        return stage_table(self.all_entries.groupBy("dataset_id").agg(F.ceil(F.count("*") * PARTS_A_TASK / self.task_entries).alias("parts")))

    @cached_property
    def tasks(self) -> int:
        return max(shuffle_partitions(self.all_entries.sparkSession), self.all_entries.count() // self.task_entries + 1)

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, "dataset_id", "part")

    def _of_cells(self, df: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("sample_id", "cell_index"), F.col("parts"))
        return self._deal(df.join(F.broadcast(self.sizes), "dataset_id").withColumn("part", part).drop("parts"))

    def distinct(self, entries: DataFrame) -> DataFrame:
        """``entries`` without exact repeats, dealt out by their cell's ``part``."""
        return self._of_cells(entries).dropDuplicates([*ENTRY_KEY, "part"])

    def cells(self, cells: DataFrame) -> DataFrame:
        """``cells`` with their part, where its entries are; to be joined on ``PART_CELL``."""
        return self._of_cells(cells).hint("shuffle_hash")

    def genes(self, genes: DataFrame) -> DataFrame:
        """A copy of each study's ``genes`` for each of its parts; to be joined on ``PART_GENE``."""
        part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
        return self._deal(genes.join(F.broadcast(self.sizes), "dataset_id").withColumn("part", part).drop("parts")).hint("shuffle_hash")
