"""Create, read and write a single catalog table. Each table has one writer at a time."""

import json
import logging
import secrets
from collections.abc import Collection, Mapping
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    length,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from feedmill import files
from feedmill.scratch import Scratch
from feedmill.session import MAX_OPEN_FILES, run_concurrently, unsorted_writes
from feedmill.warehouse.spec import TableSpec

log = logging.getLogger(__name__)

_NAMESPACE_LOCK = Lock()
_FILE_OPTIONS = {"compression": "zstd"}


class Table:
    """A Parquet table. Opening it creates the table or evolves its schema to match the spec."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        namespace: str,
        name: str,
        namespace_dir: str,
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"`{namespace}`.`{name}`"
        self.location = f"{namespace_dir}/{name}"
        self._side_folder = f"{namespace_dir}/_feedmill/{name}"
        self._layout_marker = f"{self._side_folder}/layout"
        self._pending_marker = f"{self._side_folder}/pending"
        self._highest_marker = f"{self._side_folder}/highest"

        location_existed = self._claim_folder()
        with _NAMESPACE_LOCK:
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(namespace_dir)}"
            )
        if spark.catalog.tableExists(self.name):
            self._require_own_location()
            self._catch_up_with_declaration()
        else:
            self._create()
        if location_existed and spec.partitions:
            # The catalog may have been lost with its session, or be stale after an interrupted write.
            spark.catalog.recoverPartitions(self.name)
        self._schema = spark.table(self.name).schema
        self.columns = self._schema.names

    def scan(self, partitions: Collection[Row] | None = None) -> DataFrame:
        """Read all stored columns from the whole table or the given partitions.

        If no files match, the plan is an empty relation, so Spark can optimize away joins with it.
        """
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if not self.spec.partitions:
            return (
                df
                if (partitions is None or partitions) and df.inputFiles()
                else df.limit(0)
            )
        existing_partitions = self._stored_partitions(partitions)
        return (
            df
            if partitions is None and existing_partitions
            else self.within(df, existing_partitions)
        )

    def read(self, partitions: Collection[Row] | None = None) -> DataFrame:
        """Like ``scan``, but return only the declared columns."""
        return self.scan(partitions).select(*self.spec.columns)

    def stream(self) -> DataFrame:
        """Read an append-only table as a file stream, regardless of file age."""
        return (
            self.spark.readStream.schema(self._schema)
            .option("maxFileAge", "36500d")
            .parquet(self.location)
        )

    def within(self, df: DataFrame, partitions: Collection[Row]) -> DataFrame:
        """Filter stored or conformed rows to the given partitions."""
        names = self.spec.partition_names
        # Per-column filters allow metastore partition pruning. The combined filter makes the match exact.
        filters = {
            f"`{name}`": {partition[name] for partition in partitions} for name in names
        }
        if len(names) > 1:
            filters[f"concat_ws('/', {', '.join(filters)})"] = {
                "/".join(partition) for partition in partitions
            }
        for expression, values in filters.items() if partitions else ():
            df = df.filter(
                f"{expression} IN ({', '.join(map(_quote_sql_string, sorted(values)))})"
            )
        return df if partitions else df.limit(0)

    def highest(self, id_column: str) -> int:
        """Return the maximum id in a column, or 0 if the table is empty. Cached for serial keys to avoid a scan."""
        is_serial = self.spec.serial and (id_column,) == self.spec.key
        if is_serial and (
            cached_max_id := files.read_marker(self.spark, self._highest_marker)
        ):
            return int(cached_max_id)
        max_id = self.scan().agg(F.max(id_column)).first()[0] or 0
        if is_serial:
            self._remember_highest(max_id)
        return max_id

    def partitions_of(self, df: DataFrame) -> list[Row]:
        """Return the target partitions of ``df``, with string values. An unpartitioned table counts as one.

        The list grows with the date range and the number of shards, not with the number of rows.
        """
        if not self.spec.partitions:
            return [] if df.isEmpty() else [Row()]
        keys_df = self._laid_out(df).select(
            struct(*self.spec.partition_names).alias("row")
        )
        obs = Observation()
        keys_df.observe(obs, self.partition_list(col("row")).alias("all")).write.save(
            format="noop", mode="append"
        )
        return parse_partition_list(obs.get["all"])

    def partition_list(self, row: Column, condition: Column | None = None) -> Column:
        """Aggregate the distinct partitions of the rows, optionally filtered, as JSON for ``parse_partition_list``."""
        values = struct(
            *(
                row[name].cast("string").alias(name)
                for name in self.spec.partition_names
            )
        )
        return to_json(
            collect_set(values if condition is None else when(condition, values))
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Apply the table's schema and defaults to new rows, and enforce its constraints.

        A constraint violation fails the write job, so no rows from that batch are stored.
        Columns that the table does not have are passed through.
        """
        spec = self.spec
        constrained_cols = {
            *spec.key,
            *spec.required,
            *spec.max_lengths,
            *spec.defaults,
        }
        aligned_df = self._aligned(
            df, *(name for name in df.columns if name not in self.columns)
        )
        return self._with_folders(
            aligned_df.withColumns(
                {name: self._guarded(name) for name in constrained_cols}
            )
        )

    def append(self, df: DataFrame, from_scan: bool = False) -> int:
        """Append rows as they are, in evenly sized files, and return the row count.

        Set ``from_scan`` for rows read directly from files. They are only shuffled if they span many partitions.
        """
        # Jobs with the same attempt id share a temporary directory. Without a unique id, this job would
        # also commit the finished tasks of an earlier, killed append and duplicate their rows.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        obs = Observation()
        max_id = F.max(self.spec.key[0] if self.spec.serial else lit(0))
        distribute = (
            self._in_passes if from_scan and self.spec.partitions else self._packed
        )
        observed_df = distribute(self._laid_out(df)).observe(
            obs, count("*").alias("rows"), max_id.alias("top")
        )
        previous_max_id = self._forget_highest()
        self._insert("INTO", observed_df, attempt_options)
        if previous_max_id is not None:
            self._remember_highest(max(previous_max_id, obs.get["top"] or 0))
        return obs.get["rows"]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Row] | None = None,
        pack: bool = True,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``, which must not read from this table.

        The new rows are computed and written once, and the existing data stays until then. Partitions that
        receive no rows are cleared afterwards. ``pack=False`` avoids a shuffle when each task already
        reads from only a few partitions.
        """
        self._forget_highest()
        if not self.spec.partitions:
            self._replace_files(df)
            return
        old_partitions = self._stored_partitions(partitions)
        obs = Observation()
        output_df = self._packed(self._laid_out(df)) if pack else self._laid_out(df)
        written_partitions = self.partition_list(
            struct(*self.spec.partition_names)
        ).alias("written")
        self._overwrite(
            output_df.observe(obs, written_partitions) if old_partitions else output_df,
            "dynamic",
        )
        for partition in old_partitions and old_partitions.difference(
            parse_partition_list(obs.get["written"])
        ):
            self._empty(partition)

    def rewrite(self, df: DataFrame, retained_df: DataFrame | None = None) -> None:
        """Overwrite partitions with rows that may be derived from this table, without risking data loss.

        The rows are first staged outside the table, clustered by partition. A marker points to the staged
        copy until the table has been overwritten from it, so if the process is interrupted, the next
        writer retries the overwrite.

        ``retained_df`` holds existing rows to preserve in the partitions of ``df``. They are also staged,
        but written only once and without a shuffle: their files are moved in after the overwrite.
        """
        scratch = Scratch(self.spark, self._side_folder)
        path = scratch.new_path()

        def stage_retained() -> None:
            if retained_df is not None:
                with unsorted_writes(retained_df.sparkSession):
                    retained_df.write.options(**_FILE_OPTIONS).parquet(
                        f"{path}-kept", partitionBy=self.spec.partition_names
                    )

        try:
            run_concurrently(
                self.spark,
                stage_retained,
                lambda: self._packed(df).write.options(**_FILE_OPTIONS).parquet(path),
            )
        except BaseException:
            scratch.discard()
            raise
        self._forget_highest()
        files.write_marker(self.spark, self._pending_marker, path)
        self._overwrite_from(path)
        scratch.discard()

    def pending_rewrite(self) -> str:
        """Return the staging path of a ``rewrite`` whose overwrite is in progress or was interrupted, if any."""
        return files.read_marker(self.spark, self._pending_marker)

    def finish_pending_rewrite(self) -> None:
        """Complete an interrupted ``rewrite``. Only the table's writer may call this."""
        if path := self.pending_rewrite():
            log.warning(
                "finishing an interrupted write to %s; %s is not needed afterwards",
                self.name,
                path,
            )
            self._overwrite_from(path)

    def _claim_folder(self) -> bool:
        """Create the table directory, or return True if it exists. Reject an unmanaged or differently partitioned one."""
        layout = "/".join(["table", *self.spec.partition_names])
        if not files.exists(self.spark, self.location):
            files.write_marker(self.spark, self._layout_marker, layout)
            self._remember_highest(0)
            files.ensure_directory(self.spark, self.location)
            return False
        stored_layout = files.read_marker(self.spark, self._layout_marker)
        if not stored_layout:
            raise ValueError(
                f"{self.location} exists and is not a table of this warehouse"
            )
        if stored_layout != layout:
            raise ValueError(
                f"{self.name} is stored as {stored_layout}, but the settings call for {layout}"
            )
        return True

    def _create(self) -> None:
        partition_cols = ", ".join(self.spec.partition_names)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._definitions(self.spec.stored_columns)}) USING parquet "
            + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
            + f"COMMENT {_quote_sql_string(self.spec.description)} LOCATION {_quote_sql_string(self.location)}"
        )

    def _require_own_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        catalog_location = {
            detail.col_name: detail.data_type for detail in details
        }.get("Location", "")
        if self.location not in (catalog_location, unquote(catalog_location)):
            raise ValueError(
                f"{self.name} is already registered at {catalog_location}, not at {self.location}"
            )

    def _catch_up_with_declaration(self) -> None:
        comments = {
            column.name: column.metadata.get("comment")
            for column in self.spark.table(self.name).schema
        }
        missing_cols = {
            name: sql_type
            for name, sql_type in self.spec.stored_columns.items()
            if name not in comments
        }
        if missing_cols:
            log.info("adding %s to %s", ", ".join(missing_cols), self.name)
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({self._definitions(missing_cols)})"
            )
        for name, comment in self.spec.meanings.items():
            if (
                comments.get(name, comment) != comment
                and name not in self.spec.partition_names
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ALTER COLUMN `{name}` COMMENT {_quote_sql_string(comment)}"
                )

    def _definitions(self, columns: Mapping[str, str]) -> str:
        comments = {
            name: f" COMMENT {_quote_sql_string(comment)}"
            for name, comment in self.spec.meanings.items()
        }
        return ", ".join(
            f"`{name}` {sql_type}{comments.get(name, '')}"
            for name, sql_type in columns.items()
        )

    def _stored_partitions(self, candidates: Collection[Row] | None) -> set[Row]:
        split_paths = (
            row.partition.split("/")
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        existing = {
            Row(**dict(map(unquote, segment.split("=")) for segment in segments))
            for segments in split_paths
        }
        return existing if candidates is None else existing.intersection(candidates)

    def _forget_highest(self) -> int | None:
        """Invalidate and return the cached maximum id, so an interrupted write cannot leave a stale value."""
        cached_max_id = self.spec.serial and files.read_marker(
            self.spark, self._highest_marker
        )
        self._remember_highest("")
        return int(cached_max_id) if cached_max_id else None

    def _remember_highest(self, max_id: int | str) -> None:
        if self.spec.serial:
            files.write_marker(self.spark, self._highest_marker, str(max_id))

    def _replace_files(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table via staging, as Spark would truncate it before computing the new rows."""
        if not self.scan().inputFiles():
            self.append(df)
            return
        with Scratch(self.spark, self._side_folder) as scratch:
            path = scratch.new_path()
            self._laid_out(df).write.options(**_FILE_OPTIONS).parquet(path)
            self._empty(Row())
            files.move_matching_files(self.spark, path, "part-*", self.location)

    def _empty(self, partition: Row) -> None:
        names = self.spec.partition_names
        values = ", ".join(
            f"`{name}` = {_quote_sql_string(partition[name])}" for name in names
        )
        empty_df = self._aligned(self.spark.range(0).select()).drop(*names)
        self._insert(
            "OVERWRITE",
            empty_df,
            {"partitionOverwriteMode": "static"},
            values and f"PARTITION ({values})",
        )
        if values:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({values})"
            )

    def _overwrite_from(self, path: str) -> None:
        """Commit staged data. A marker stops a retry from overwriting retained files that were already moved in."""
        if not files.exists(self.spark, f"{path}-overwritten"):
            self._overwrite(
                self.spark.read.schema(self._schema).parquet(path), "dynamic"
            )
            files.write_marker(self.spark, f"{path}-overwritten", "")
        if files.exists(self.spark, f"{path}-kept"):
            files.move_matching_files(
                self.spark, f"{path}-kept", "part-*", self.location
            )
            self.spark.catalog.refreshTable(self.name)
        files.write_marker(self.spark, self._pending_marker, "")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._insert("OVERWRITE", df, {"partitionOverwriteMode": mode})

    def _insert(
        self, mode: str, df: DataFrame, options: dict, partition_sql: str = ""
    ) -> None:
        """Insert rows using SQL, because ``insertInto`` ignores write options."""
        options_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in (_FILE_OPTIONS | options).items()
        )
        with unsorted_writes(df.sparkSession):
            df.sparkSession.sql(
                f"INSERT {mode} {self.name} WITH ({options_sql}) {partition_sql} TABLE {{rows}}",
                rows=df,
            )

    def _aligned(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast and reorder columns to match the table schema, since inserts resolve columns by position."""
        quoted_cols = {name: f"`{name}`" for name in df.columns}
        casts = (
            f"CAST({quoted_cols.get(column.name, 'NULL')} AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self._schema
        )
        return df.selectExpr(*casts, *(quoted_cols[name] for name in extra_cols))

    def _with_folders(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {partition.name: partition.derive() for partition in self.spec.partitions}
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._with_folders(self._aligned(df))

    def _packed(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition. Unlike a repartition, a rebalance splits skewed partitions."""
        return (
            df.hint("rebalance", *self.spec.partition_names)
            if self.spec.partitions
            else df
        )

    def _in_passes(self, df: DataFrame) -> DataFrame:
        """Keep each task's output partitions within the open file limit. Two scans cost less than a shuffle."""
        partition_keys = ["/".join(partition) for partition in self.partitions_of(df)]
        if len(partition_keys) <= MAX_OPEN_FILES:
            return df
        if len(partition_keys) > 2 * MAX_OPEN_FILES:
            return self._packed(df)
        partition_key = concat_ws(
            "/", *(col(name).cast("string") for name in self.spec.partition_names)
        )
        in_first_half = partition_key.isin(partition_keys[: len(partition_keys) // 2])
        return df.filter(in_first_half).unionByName(df.filter(~in_first_half))

    def _guarded(self, name: str) -> Column:
        value = col(name)
        if name in self.spec.defaults:
            value = coalesce(value, expr(self.spec.defaults[name]))
        if max_length := self.spec.max_lengths.get(name):
            length_error = raise_error(
                f"{self.spec.name}.{name} is longer than {max_length} characters"
            )
            value = when(length(value) > max_length, length_error).otherwise(value)
        if self.spec.needs_value(name):
            null_error = raise_error(f"{self.spec.name}.{name} must not be null")
            value = when(value.isNull(), null_error).otherwise(value)
        return value


def parse_partition_list(partitions_json: str) -> list[Row]:
    """Parse the JSON result of ``Table.partition_list`` into a sorted list of partitions."""
    return sorted(Row(**values) for values in json.loads(partitions_json))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
