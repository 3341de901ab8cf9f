"""A layered warehouse on shared storage: bronze, silver and gold namespaces.

Tables are Parquet directories under ``<root>/<layer>/<name>`` registered in the
catalog as ``<layer>.<name>``; views are catalog views of the same form, so other
sessions can read both. Each run has a prefix of its own for its layers. The root lives under the shared folder the cluster
names in ``spark.checkpoint.dir``, so written tables survive executor loss and
can cut long lineages.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared folder")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/faretrail/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Published:
    layer: str
    name: str
    kind: str
    catalog_name: str
    columns: list[str]
    partitioned: bool = False


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    catalog_prefix: str = ""
    published: list[Published] = field(default_factory=list)

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A warehouse in a new folder of its own under the shared root.

        Catalog names are ``run_<id>_<layer>.<name>``, so runs sharing a catalog never
        replace each other's tables.
        """
        root = new_run_root(spark, job)
        return cls(spark, root, catalog_prefix=f"run_{root.rpartition('-')[2]}_")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.catalog_prefix}{layer}"

    def _ensure_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    def _record(self, entry: Published) -> None:
        self.published = [
            p for p in self.published if not (p.layer == entry.layer and p.name == entry.name)
        ]
        self.published.append(entry)

    def write_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Replace table ``layer.name`` with ``df`` and return it read back by name."""
        path = self.path(layer, name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return self.register_table(layer, name, df.schema, partition_by)

    def write_tables(self, layer: str, tables: dict[str, DataFrame], parallel: int = 8) -> dict[str, DataFrame]:
        """Replace several independent tables at once and return them read back by name.

        The writes are submitted as concurrent Spark jobs, so small outputs (marts)
        keep the cluster busy together instead of one after another.
        """
        def save(item):
            name, df = item
            df.write.mode("overwrite").format("parquet").save(self.path(layer, name))

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            list(pool.map(save, tables.items()))
        return {name: self.register_table(layer, name, df.schema) for name, df in tables.items()}

    def register_table(
        self, layer: str, name: str, schema: T.StructType, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Point ``layer.name`` in the catalog at the table's folder and return it.

        Partitioned tables are registered with their partition folders, so reads
        by name prune partitions like reads by path.
        """
        self._ensure_database(layer)
        catalog_name = f"{self.database(layer)}.{name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {_quoted(catalog_name)}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        location = self.path(layer, name).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {_quoted(catalog_name)} ({columns}) USING parquet {partitioned} LOCATION '{location}'"
        )
        entry = Published(layer, name, "table", catalog_name, list(schema.fieldNames()), bool(partition_by))
        self._record(entry)
        self.refresh(layer, name)
        return self.table(layer, name)

    def refresh(self, layer: str, name: str) -> None:
        """Pick up files and partition folders written to a table since it was registered."""
        entry = self._entry(layer, name)
        if entry.partitioned:
            self.spark.sql(f"ALTER TABLE {_quoted(entry.catalog_name)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(entry.catalog_name)

    def partition_values(self, layer: str, name: str) -> list[str]:
        """Values of a single-column partitioned table's partitions, from catalog metadata only."""
        entry = self._entry(layer, name)
        rows = self.spark.sql(f"SHOW PARTITIONS {_quoted(entry.catalog_name)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def _entry(self, layer: str, name: str) -> Published:
        for p in self.published:
            if p.layer == layer and p.name == name:
                return p
        raise KeyError(f"{layer}.{name} is not published")

    def has(self, layer: str, name: str) -> bool:
        return any(p.layer == layer and p.name == name for p in self.published)

    def register_external(self, path: str, layer: str, name: str) -> DataFrame:
        """Publish an existing, externally managed Parquet table under ``layer.name``."""
        self._ensure_database(layer)
        catalog_name = f"{self.database(layer)}.{name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {_quoted(catalog_name)}")
        self.spark.catalog.createTable(catalog_name, path=path, source="parquet")
        columns = self.spark.table(catalog_name).columns
        self._record(Published(layer, name, "table", catalog_name, columns))
        return self.table(layer, name)

    def publish_view(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store the rows of ``df`` once and expose them as a catalog view, readable from any session of the catalog."""
        self._ensure_database(layer)
        rows = f"{self.path(layer, name)}_rows"
        df.write.mode("overwrite").parquet(rows)
        view = f"{self.database(layer)}.{name}"
        columns = ", ".join(f"`{c}`" for c in df.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(view)} AS SELECT {columns} FROM parquet.`{rows}`")
        self._record(Published(layer, name, "view", view, list(df.columns)))
        return self.table(layer, name)

    def publish_statement(self, statement: str, layer: str, name: str) -> DataFrame:
        """Expose a SQL statement as a catalog view; it stores no rows and runs at every read."""
        self._ensure_database(layer)
        view = f"{self.database(layer)}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(view)} AS {statement}")
        self._record(Published(layer, name, "view", view, self.spark.table(view).columns))
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        """A published object read back by its catalog name, columns in written order."""
        entry = self._entry(layer, name)
        return self.spark.table(entry.catalog_name).select(*entry.columns)


def _quoted(catalog_name: str) -> str:
    return ".".join(f"`{part}`" for part in catalog_name.split("."))
