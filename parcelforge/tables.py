"""Loading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge import schemas

# Tables whose files were found to carry every declared column, by path, for this process.
_CHECKED_PATHS: set[str] = set()


class Tables:
    """The roll, address-point and import tables kept as Parquet below one folder.

    `layout` maps a table name to its path relative to `root`; the default is
    `<root>/<name>.parquet`.  Each table is read with its declared schema, so Parquet
    column pruning and filter pushdown apply and no type is inferred.  `given` holds tables that
    come from elsewhere, such as a snapshot of the address points.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet",
                 given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.given = given or {}

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema.

        A declared column missing from the files would read as all nulls, so the files'
        column names are checked from a Parquet footer, once per path in this process.
        """
        if name in self.given:
            return self.given[name]
        declared = schemas.TABLES[name]
        path = self.path(name)
        if path not in _CHECKED_PATHS:
            found = {f.name.lower() for f in self.spark.read.parquet(path).schema.fields}
            missing = [f.name for f in declared.fields if f.name.lower() not in found]
            if missing:
                raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
            _CHECKED_PATHS.add(path)
        return self.spark.read.schema(declared).parquet(path)

    def fingerprint(self, *names: str) -> str:
        """A text that changes when a file of the tables `names` is added, removed or rewritten.

        Spark lists the files with their sizes and times; their contents are not read.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            [self.path(n) for n in names])
        found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(
            F.xxhash64("path", "length", "modificationTime")).alias("files")).first()
        return f"{found['n']}-{(found['files'] or 0) % 2 ** 64:016x}"

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
