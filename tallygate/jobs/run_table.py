"""A table of run output, partitioned by batch ID."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, substring_index

from tallygate import filesystem
from tallygate.sources.table import Table, read_partitions


def build_run_id(batch_id: str) -> Column:
    """Build a run ID from `batch_id` and `dataset_no`. Runs in the same batch share files."""
    return concat_ws("-", lit(batch_id), "dataset_no")


def extract_batch_id() -> Column:
    """Extract the batch ID from the `run_id` column."""
    return substring_index("run_id", "-", 1)


class RunTable:
    """Stores all run output. The audit table determines which rows are visible to readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.own_batches: dict[str, Table] = {}

    def write(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write a batch's rows and read them back."""
        self.own_batches[batch_id] = self._batch(batch_id)
        return self.own_batches[batch_id].replace(df)

    def read(self, batch_ids: Iterable[str]) -> DataFrame:
        """Read the given batches without listing or scanning other partitions."""
        folders = [
            folder
            for batch_id in batch_ids
            for folder in self._batch(batch_id).folders()
        ]
        return read_partitions(self.spark, self.path, self.schema, folders)

    def read_runs(self, *run_ids: str) -> DataFrame:
        """Read the output of the given runs, whether or not it was published."""
        batch_ids = {run_id.partition("-")[0] for run_id in run_ids}
        return self.read(batch_ids).filter(col("run_id").isin(*run_ids))

    def read_all(self) -> DataFrame:
        """Read all stored rows."""
        folders = [self.path] if filesystem.exists(self.spark, self.path) else []
        return read_partitions(self.spark, self.path, self.schema, folders)

    def batch_folders(self) -> dict[str, str]:
        """Map each stored batch ID to its partition path."""
        names = filesystem.children(self.spark, self.path)
        return {name.removeprefix("batch="): f"{self.path}/{name}" for name in names}

    def _batch(self, batch_id: str) -> Table:
        path = f"{self.path}/batch={batch_id}"
        return Table(self.spark, path, self.schema, partition_by=self.partition_by)
