"""Stored tables of the warehouse: Parquet datasets under one root folder.

Every write of a table makes a new version folder; no earlier file is changed
or removed. A numbered manifest names the current version of each table, and
creating the next manifest switches tables in one step: a write that fails
leaves the earlier content, and results read earlier stay readable. Tables are
read back with their declared schema, so even an empty table keeps its column
types.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import restored, shortened
from tillroll.operators.conform import conform_to
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.session import shared_work_dir

# Fact storage: one folder per month, rows sorted so that date and channel
# ranges are tight per row group, and Bloom filters on both ids so a lookup
# by customer or article skips row groups that cannot hold it.
FACT_PARTITION_COLUMN = "transaction_ym"
FACT_SORT_COLUMNS = ("transaction_date", "sales_channel_id", "customer_id")
FACT_BLOOM_FILTER_COLUMNS = ("customer_id", "article_id")
#: Ids are long random hex texts, which faster codecs store at full length.
COMPRESSION = "zstd"


class Warehouse:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[str, str] | None = None

    @classmethod
    def default(cls, spark: SparkSession) -> Warehouse:
        """The warehouse under the session's shared work folder."""
        return cls(spark, f"{shared_work_dir(spark)}/warehouse")

    def folder(self, name: str) -> str:
        """Folder of a store without versions, such as reports and ledgers by run."""
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """A fresh version folder for table ``name``."""
        return f"{self.root}/versions/{name}/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Folder of the current version of table ``name``, inside a block of :meth:`together` the one written there."""
        current = self._manifest()[1] | (self._pending or {})
        if name not in current:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return current[name]

    def has(self, name: str) -> bool:
        """Whether table ``name`` was ever written."""
        return name in self._manifest()[1] | (self._pending or {})

    @contextmanager
    def together(self) -> Iterator[None]:
        """Switch all tables written inside the block at once, at its end; none if it fails."""
        if self._pending is not None:  # part of an outer block
            yield
            return
        self._pending = {}
        try:
            yield
            written = self._pending
        finally:
            self._pending = None
        self._switch(written)

    def _files(self):
        """Hadoop's path class, the file system of the root, and the manifests' folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root}/manifests")
        return path, folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _manifest(self) -> tuple[int, dict[str, str]]:
        """Number and content of the latest manifest."""
        path, files, folder = self._files()
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        if not numbers:
            return 0, {}
        stream = files.open(path(folder, f"{max(numbers)}.json"))
        try:
            return max(numbers), json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _switch(self, written: Mapping[str, str]) -> None:
        """Create the next manifest; a concurrent one of the same number makes this fail."""
        number, current = self._manifest()
        path, files, folder = self._files()
        draft, final = path(folder, f"{uuid.uuid4().hex}.draft"), path(folder, f"{number + 1}.json")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(current | dict(written)).encode()))
        stream.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another run has published to {self.root} meanwhile")

    @staticmethod
    def read_schema(name: str) -> T.StructType:
        """Declared schema of a stored table."""
        return TABLE_SCHEMAS[name]

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        shorten: Sequence[str] = (),
    ) -> None:
        """Replace table ``name`` with ``df`` (conformed to its declared schema).

        Ids named in ``shorten`` are moved between tasks as shorter bytes.
        """
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            df = conform_to(df, schema)
        if partition_by:
            # Rebalance on the folder keys: rows of one month meet in one
            # partition, which adaptive execution splits into advisory-size
            # pieces when large (and merges when small), so each month gets
            # few, well-sized files. Unlike range partitioning, no sampling
            # pass re-reads the input.
            ids = [c for c in shorten if c in df.columns]
            df = df.withColumns({c: shortened(c) for c in ids}).hint("rebalance", *partition_by)
            df = df.withColumns({c: restored(c) for c in ids})
            df = df.sortWithinPartitions(*partition_by, *sort_within)
        elif sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.option("compression", COMPRESSION)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.new_path(name)
        writer.parquet(path)
        with self.together():
            self._pending[name] = path

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def publish(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        """Write table ``name`` and return it read back from storage."""
        self.write(name, df, **kwargs)
        return self.read(name)

    def parts(self, name: str) -> dict[str, str]:
        """Folders of the parts of a table that is stored in parts, by part."""
        current = self._manifest()[1] | (self._pending or {})
        return {key.removeprefix(f"{name}/"): path for key, path in current.items() if key.startswith(f"{name}/")}

    def write_parts(self, name: str, df: DataFrame, part: Column) -> None:
        """Add or replace the parts of table ``name`` that ``df`` has rows of; other parts keep their files."""
        path, column = self.new_path(name), "_stored_part"
        rows = conform_to(df, TABLE_SCHEMAS[name]).withColumn(column, part)
        rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
        hadoop_path, files, _ = self._files()
        folders = [f.getPath().getName() for f in files.listStatus(hadoop_path(path)) if f.isDirectory()]
        with self.together():
            self._pending |= {f"{name}/{folder.split('=', 1)[1]}": f"{path}/{folder}" for folder in folders}

    def read_parts(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Table ``name`` from its stored parts, or from some of them."""
        stored = self.parts(name)
        paths = [path for part, path in stored.items() if parts is None or part in parts]
        schema = TABLE_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_fact(self, fact: DataFrame) -> None:
        """Store the fact partitioned by month, sorted, with id Bloom filters."""
        options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in FACT_BLOOM_FILTER_COLUMNS}
        self.write(
            "fact_transactions",
            fact,
            partition_by=(FACT_PARTITION_COLUMN,),
            sort_within=FACT_SORT_COLUMNS,
            options=options,
            shorten=("customer_id",),
        )

    def publish_fact(self, fact: DataFrame) -> DataFrame:
        self.write_fact(fact)
        return self.read("fact_transactions")
