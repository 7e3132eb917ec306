"""Read-only access to a folder of tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import TABLE_SPECS, column_types
from tallyhouse.sources.changes import apply_change_sets
from tallyhouse.sources.files import exists, is_folder


@dataclass(frozen=True)
class Snapshot:
    """An export or warehouse folder with one ``NAME.parquet`` file or folder per table.

    Tables are read with their declared schema, so opening one does not trigger a Spark job.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{str(self.root).rstrip('/')}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        spec, path = TABLE_SPECS[name], self.path(name)
        df = self.spark.read.schema(spec.columns).parquet(path)
        return apply_change_sets(df.selectExpr(*column_types(spec.columns)), path, spec)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they are added."""
        reader = self.spark.readStream.schema(TABLE_SPECS[name].columns)
        path = self.path(name)
        if not is_folder(self.spark, path):
            # A streaming source rejects a single file path, but accepts a glob that matches it.
            path = path.removesuffix("parquet") + "{parquet}"
        df = reader.options(**stream_options(files_per_batch)).parquet(path)
        return df.selectExpr(*column_types(TABLE_SPECS[name].columns))


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return options for a file stream that accepts new files regardless of their age."""
    options = {"maxFileAge": "365000d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
