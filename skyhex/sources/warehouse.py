"""Versioned, copy-on-write Parquet tables.

Spark cannot overwrite files that it is reading, and an interrupted write must not lose data.
Data files are therefore immutable: each write goes to a new directory, then commits a small
manifest listing the table's current files. A read is a plain Parquet scan of those files. An upsert
is an anti-join and a union over the files that contain a matching key. A DataFrame stays pinned to
the version it was read from. Each table supports one writer at a time.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from skyhex.functions import clock
from skyhex.functions.clock import HOUR, Hours
from skyhex.operators import admission
from skyhex.operators.grids import EQUAL_AREA, GRIDS, Grid, common_grid
from skyhex.operators.keyed import Key, anti_join, key_columns, semi_join
from skyhex.operators.ranking import with_row_number
from skyhex.sources.files import HadoopFileSystem, plain_location
from skyhex.sources.parquet import (
    TimePartitionedDataset,
    repartition_for_write,
    format_partition_path,
    create_time_sorted_writer,
    create_empty_df,
    read_parquet,
)
from skyhex.sources.versions import Segment, TableVersion
from skyhex.tables import Table

Transform = Callable[[DataFrame], DataFrame]


def collect_distinct_hours(df: DataFrame, time: str) -> set[int | None]:
    """Collect the distinct hours in ``df``. The result is bounded by time span, not data volume."""
    return {
        hour
        for (hour,) in df.select(clock.time_bucket(time, HOUR)).distinct().collect()
    }


def define_quarantine_table(table: Table) -> Table:
    """Define the quarantine table for rows that violate the constraints of ``table``."""
    columns = {**table.columns, "offered_as": "bigint", "verdict": "string"}
    return Table(f"refused_{table.name}", columns, key=tuple(columns))


class _WriteResult(NamedTuple):
    pieces: tuple[Segment, ...] = ()
    n_new: int = 0
    last_id: int | None = None


class StoredTable:
    """A table in a :class:`Warehouse`. It reads as empty until the first write.

    Writes return the number of new rows. Rows without a row ID are assigned consecutive IDs,
    starting after the highest ID ever stored.
    """

    def __init__(self, warehouse: "Warehouse", table: Table) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = table
        self.folder = warehouse.path("tables", table.name)
        self._files = HadoopFileSystem(self.spark)

    def version(self) -> TableVersion:
        return TableVersion.latest(self._files, self.folder)

    def exists(self) -> bool:
        return self.version().number > 0

    def create(self, starting_from: str | None = None, **properties: object) -> None:
        """Create the table if it does not exist, either empty or from an external Parquet dataset.

        The external dataset is read in place and never modified.
        """
        if not self.exists():
            segments = (
                (Segment(self._files.absolute(starting_from)),) if starting_from else ()
            )
            TableVersion(1, segments, properties=properties).save(
                self._files, self.folder
            )

    def branch_from(self, source: "StoredTable") -> None:
        """Create the table as a shallow clone of ``source``, sharing its current data files."""
        replace(source.version(), number=1).save(self._files, self.folder)

    def set_properties(self, **properties: object) -> None:
        base = self.version()
        self._commit(base, base.pieces, _WriteResult(), **properties)

    def enforce(self) -> None:
        """Enforce the table's constraints on future writes. Existing rows are left unchanged.

        Invalid rows are routed to the quarantine table (see :func:`define_quarantine_table`).
        """
        if not self.table.rules:
            raise ValueError(f"{self.table.name} declares no rules.")
        self.set_properties(enforced=True)

    def is_enforced(self) -> bool:
        return self.version().properties.get("enforced", False)

    def read(
        self, *, since: datetime | None = None, hours: Hours | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by ``since`` or ``hours`` with partition pruning."""
        return self._scan(self.version().pieces, since, hours)

    def written_between(self, start_version: int, end_version: int) -> DataFrame:
        """Read the rows written in an inclusive version range and still live in ``end_version``."""
        before, after = (
            TableVersion.load(self._files, self.folder, n)
            for n in (start_version - 1, end_version)
        )
        previous_writes = {segment.write for segment in before.pieces}
        return self._scan(
            segment for segment in after.pieces if segment.write not in previous_writes
        )

    def last_id(self) -> int:
        """Return the highest row ID ever stored, or 0 if there is none."""
        return self._base().last_id

    def append(
        self, df: DataFrame, *, completing: Transform | None = None, gather: bool = True
    ) -> int:
        """Append rows. Pass ``gather=False`` to skip rebalancing if they span only a few hours.

        Assigning row IDs requires a checkpoint. To keep wide columns out of it, pass a narrow
        DataFrame without IDs and use ``completing`` to add the remaining columns afterwards.
        """
        base = self._base()
        if completing and not self.is_enforced():
            df = completing(
                with_row_number(df, self.table.row_id, first=base.last_id + 1)
            )
        else:
            full_df = completing(df) if completing else df
            df = self._with_ids(self._admitted(full_df, base), base)
        return self._commit(base, base.pieces, self._write(df, gather=gather))

    def offer(
        self, df: DataFrame, order_col: str, *, all_or_nothing: bool = False
    ) -> DataFrame:
        """Append the rows that pass validation and return every input row with its ``verdict``.

        Among rows with the same key, the one with the lowest ``order_col`` value is accepted. With
        ``all_or_nothing``, any invalid row fails the batch and leaves the table unchanged.
        """
        base = self._base()
        validation = self._judge(df, base.pieces, order=order_col)
        if all_or_nothing and validation.n_refused:
            raise admission.BatchRejectedError(self.table.name, validation.n_refused)
        self._commit(
            base, base.pieces, self._write(self._with_ids(validation.accepted, base))
        )
        return validation.rows

    def overwrite(self, df: DataFrame, **properties: object) -> int:
        """Overwrite the whole table and set ``properties`` in the same commit."""
        base = self._base()
        valid_df = self._admitted(df, replace(base, pieces=()))
        return self._commit(
            base, (), self._write(self._with_ids(valid_df, base)), **properties
        )

    def rewrite(
        self,
        df: DataFrame,
        *,
        keep_flat: bool = False,
        set_aside: Callable[[int], int] | None = None,
        **properties: object,
    ) -> int:
        """Replace the table with a rewrite of its own rows, skipping ID assignment and validation.

        With ``keep_flat``, an imported dataset stays unpartitioned, which avoids a shuffle.

        ``set_aside`` is called with the written row count before the commit. It saves the excluded
        rows and returns their highest ID or 0, which avoids scanning the table for that ID.
        """
        base = self.version() if set_aside else self._base()
        is_unpartitioned = keep_flat and not any(
            segment.folder for segment in base.pieces
        )
        write_result = self._write(df, flat=is_unpartitioned)
        max_excluded_id = set_aside(write_result.n_new) if set_aside else 0
        if self.table.row_id and base.last_id is None:
            base = replace(base, last_id=max_excluded_id)
        return self._commit(base, (), write_result, **properties)

    def append_absent(
        self,
        df: DataFrame,
        key: Key | None = None,
        *,
        since: datetime | None = None,
        hours: Hours | None = None,
    ) -> int:
        """Append only rows whose key is not already stored.

        ``since`` or ``hours`` limit the scan for existing keys and must cover every row in ``df``.
        """
        existing_df = self.read(since=since, hours=hours)
        return self.append(anti_join(df, existing_df, key or self.table.key))

    def upsert(
        self,
        updates_df: DataFrame,
        key: Key | None = None,
        *,
        deleting: DataFrame | None = None,
        hours: Hours | None = None,
    ) -> int:
        """Upsert ``updates_df``, replacing all rows with matching keys. It is read more than once.

        Keys in ``deleting`` are deleted in the same commit. Only files with a matching key are
        rewritten. In a time-partitioned table, only the ``hours`` of the two inputs are scanned;
        pass them if known.
        """
        base, key = self._base(), key_columns(key or self.table.key)
        updates_df = self._admitted(updates_df, base, replacing=key)
        affected_keys_df = updates_df.select(*key)
        if deleting is not None:
            affected_keys_df = affected_keys_df.union(deleting.select(*key))
        matches_per_file = {}
        if base.pieces:
            if self.table.layout and hours is None:
                input_dfs = (df for df in (updates_df, deleting) if df is not None)
                hours = set().union(
                    *(collect_distinct_hours(df, self.table.time) for df in input_dfs)
                )
            existing_df = self._scan(base.pieces, hours=hours)
            matches_per_file = _count_matches_per_file(
                existing_df, lambda df: semi_join(df, affected_keys_df, key)
            )
        new_df = self._with_ids(updates_df, base)
        return self._replace_files(
            base,
            matches_per_file,
            lambda df: anti_join(df, affected_keys_df, key),
            new_df,
        )

    def delete(self, condition: Column, *, using: Transform = lambda df: df) -> int:
        """Delete the rows for which ``condition`` is true and return the number deleted.

        As in SQL's ``DELETE ... USING``, ``using`` may join in more columns for the condition.
        """
        return self._delete(
            lambda df: using(df).filter(condition),
            lambda df: using(df).filter(~condition.eqNullSafe(True)),
        )

    def delete_before(self, cutoff: datetime) -> int:
        """Delete rows older than ``cutoff``. Only files spanning the cutoff have rows to rewrite."""
        time_col = self.table.time
        return self._delete(
            lambda df: df.filter(clock.before(time_col, cutoff)),
            lambda df: df.filter(
                clock.since(time_col, cutoff) | col(time_col).isNull()
            ),
        )

    def consolidate(self, before: datetime | None = None) -> int:
        """Compact multi-segment partitions, up to but excluding the one containing ``before``."""
        base = self._base()
        partition_cols = self.table.layout
        end = (
            format_partition_path(partition_cols, clock.hour_number(before))
            if before and partition_cols
            else None
        )
        segment_counts = Counter(segment.folder for segment in base.pieces)
        partitions_to_compact = {
            name
            for name, n in segment_counts.items()
            if n > 1 and (end is None or name < end)
        }
        if not partitions_to_compact:
            return 0
        df = self._scan(
            segment
            for segment in base.pieces
            if segment.folder in partitions_to_compact
        )
        retained_segments = [
            segment
            for segment in base.pieces
            if segment.folder not in partitions_to_compact
        ]
        return self._commit(base, retained_segments, self._write(df))

    def _base(self) -> TableVersion:
        """Return the base version for a write, computing its highest row ID if unknown."""
        version = self.version()
        id_col = self.table.row_id
        if not id_col or version.last_id is not None:
            return version
        max_id = (
            version.pieces and self._scan(version.pieces).agg(F.max(id_col)).first()[0]
        )
        return replace(version, last_id=max_id or 0)

    def _scan(
        self,
        segments: Iterable[Segment],
        since: datetime | None = None,
        hours: Hours | None = None,
    ) -> DataFrame:
        table = self.table
        if since:
            start, end = (
                format_partition_path(table.layout, n)
                for n in (clock.hour_number(since), None)
            )
            segments = [
                segment
                for segment in segments
                if not segment.folder or start <= segment.folder < end
            ]
        if hours is not None:
            partitions = {
                name
                for hour in hours
                for name in ("", format_partition_path(table.layout, hour))
            }
            segments = [segment for segment in segments if segment.folder in partitions]
        if not (paths := [path for segment in segments for path in segment.live_paths]):
            return create_empty_df(self.spark, table)
        df = read_parquet(self.spark, table, *paths)
        df = df.filter(clock.since(table.time, since)) if since else df
        return df if hours is None else df.filter(clock.in_hours(table.time, hours))

    def _admitted(
        self, df: DataFrame, base: TableVersion, replacing: Sequence[str] = ()
    ) -> DataFrame:
        if not base.properties.get("enforced"):
            return df
        order_col = self.table.row_id if self.table.row_id in df.columns else None
        return self._judge(
            df, base.pieces, order=order_col, replacing=replacing
        ).accepted

    def _judge(
        self, df: DataFrame, segments: Iterable[Segment], **options: object
    ) -> admission.ValidationResult:
        """Validate ``df`` against the table's constraints and quarantine the rejected rows."""
        rules = self.table.rules
        parent_df = self.warehouse[rules.parent].read() if rules.parent else None
        validation = admission.validate_rows(
            df, rules, self._scan(segments), parent_df, **options
        )
        if validation.n_refused:
            self.warehouse[define_quarantine_table(self.table)].append_absent(
                validation.refused.unionByName(self._scan(()), allowMissingColumns=True)
            )
        return validation

    def _delete(self, delete_filter: Transform, retain_filter: Transform) -> int:
        matches_per_file = _count_matches_per_file(self.read(), delete_filter)
        if matches_per_file:
            self._replace_files(
                self._base(), matches_per_file, retain_filter, new=self._scan(())
            )
        return sum(matches_per_file.values())

    def _replace_files(
        self,
        base: TableVersion,
        files: Iterable[str],
        retain_filter: Transform,
        new: DataFrame,
    ) -> int:
        """Replace ``files`` with their retained rows and add ``new`` rows in a single commit."""
        matched_segments, retained_segments = self._split(
            base.pieces, set(map(plain_location, files))
        )
        # Partitioning an imported dataset by time is deferred to compaction.
        unpartitioned_segments = [
            segment
            for segment in matched_segments
            if self.table.layout and not segment.folder
        ]
        if unpartitioned_segments:
            retained_segments += self._write(
                retain_filter(self._scan(unpartitioned_segments)), flat=True
            ).pieces
        other_segments = [
            segment
            for segment in matched_segments
            if segment not in unpartitioned_segments
        ]
        retained_df = (
            retain_filter(self._scan(other_segments)) if other_segments else None
        )
        return self._commit(base, retained_segments, self._write(new, retained_df))

    def _split(
        self, segments: Iterable[Segment], files: set[str]
    ) -> tuple[list[Segment], list[Segment]]:
        """Split the segments into those covering ``files`` and those covering all other files."""
        matched_segments = []
        unmatched_segments = []
        affected_paths = _include_parent_paths(files)
        for segment in segments:
            if plain_location(segment.path) not in affected_paths:
                unmatched_segments.append(segment)
                continue
            live_files = {
                file for path in segment.live_paths for file in self._files.under(path)
            }
            matched_files = {
                file for file in live_files if plain_location(file) in files
            }
            for subset, output in (matched_files, matched_segments), (
                live_files - matched_files,
                unmatched_segments,
            ):
                if names := tuple(
                    sorted(file.removeprefix(f"{segment.path}/") for file in subset)
                ):
                    output.append(
                        segment
                        if subset == live_files
                        else segment._replace(files=names)
                    )
            files = files - set(map(plain_location, matched_files))
        if files:
            raise RuntimeError(
                f"{self.table.name} does not list its file {min(files)}."
            )
        return matched_segments, unmatched_segments

    def _with_ids(self, df: DataFrame, base: TableVersion) -> DataFrame:
        id_col = self.table.row_id
        if not id_col:
            return df
        df = df.select(*(name for name in self.table.columns if name in df.columns))
        if id_col not in df.columns:
            return with_row_number(df, id_col, first=base.last_id + 1)
        new_df = with_row_number(
            df.filter(col(id_col).isNull()), id_col, first=base.last_id + 1
        )
        return df.dropna(subset=id_col).unionByName(new_df)

    def _commit(
        self,
        base: TableVersion,
        kept: Iterable[Segment],
        written: _WriteResult,
        **properties: object,
    ) -> int:
        """Commit the ``kept`` and ``written`` segments as the next version, if anything changed."""
        last_ids = (
            last_id
            for last_id in (base.last_id, written.last_id)
            if last_id is not None
        )
        segments = (*kept, *written.pieces)
        properties = {**base.properties, **properties}
        if (segments, properties) != (base.pieces, base.properties) or not base.number:
            version = TableVersion(
                base.number + 1, segments, max(last_ids, default=None), properties
            )
            version.save(self._files, self.folder)
        return written.n_new

    def _write(
        self,
        new: DataFrame,
        retained_df: DataFrame | None = None,
        *,
        flat: bool = False,
        gather: bool = True,
    ) -> _WriteResult:
        """Write the ``new`` rows and any existing rows in ``retained_df`` to a new directory."""
        table = self.table
        path = f"{self.folder}/data/{uuid.uuid4().hex}"
        partition_cols = () if flat else table.layout
        observation = Observation()
        cast_exprs = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        ]
        df = new.selectExpr(*cast_exprs, "true AS _new")
        df = (
            df
            if retained_df is None
            else df.union(retained_df.selectExpr(*cast_exprs, "false"))
        )

        metric_exprs = [count("*").alias("n_rows"), count_if("_new").alias("n_new")]
        metric_exprs += [F.max(table.row_id).alias("last_id")] if table.row_id else []
        if partition_cols:
            metric_exprs.append(clock.hours(table.time).alias("hours"))
            metric_exprs.append(bool_or(col(table.time).isNull()).alias("timeless"))
            df = repartition_for_write(df, table.time, partition_cols, gather=gather)
        elif table.rows_per_file:
            df = df.orderBy(*table.key)
        df = df.observe(observation, *metric_exprs).drop("_new")
        writer = (
            create_time_sorted_writer(df, table.time, partition_cols)
            if partition_cols
            else df.write
        )
        writer.option("maxRecordsPerFile", table.rows_per_file).parquet(path)

        metrics = observation.get
        hours = (
            [*metrics["hours"], *[None] * bool(metrics["timeless"])]
            if partition_cols
            else [None]
        )
        partitions = (
            sorted({format_partition_path(partition_cols, hour) for hour in hours})
            if metrics["n_rows"]
            else ()
        )
        segments = tuple(Segment(path, partition) for partition in partitions)
        return _WriteResult(segments, metrics["n_new"], metrics.get("last_id"))


class Warehouse:
    """A root directory containing stored tables, their exports and job progress."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopFileSystem(spark).absolute(str(root))

    def exists(self) -> bool:
        return HadoopFileSystem(self.spark).exists(self.path("tables"))

    def __getitem__(self, table: Table) -> StoredTable:
        return StoredTable(self, table)

    def grid_of(self, *tables: Table) -> Grid:
        """Return the grid used for the tables' cell keys. Raises if the grids are incompatible."""
        versions = {
            table.name: self[table].version()
            for table in tables
            if "cell" in table.columns
        }
        grid_names = {
            name: version.properties.get("grid")
            for name, version in versions.items()
            if version.number
        }
        return common_grid(
            {name: GRIDS[grid or EQUAL_AREA.name] for name, grid in grid_names.items()}
        )

    def hourly_folders(self, table: Table) -> TimePartitionedDataset:
        """Return the plain Parquet export of a table's new rows for other tools, without row IDs.

        A table on a non-default grid gets a separate export so that no dataset mixes grids.
        """
        columns = table.pick(*(name for name in table.columns if name != table.row_id))
        export_table = replace(table, columns=columns, row_id=None)
        grid = self.grid_of(table)
        name = table.name if grid is EQUAL_AREA else f"{table.name}_{grid.name}"
        return TimePartitionedDataset(
            self.spark, self.path("hourly", name), export_table
        )

    def obsolete_folders(self) -> list[str]:
        """List paths that no current table version references. Call only while no job is writing.

        Readers of earlier versions may still need them, so deletion is left to the owner.
        """
        fs = HadoopFileSystem(self.spark)
        table_dirs = [
            self.path("tables", name) for name in fs.names_in(self.path("tables"))
        ]
        segments = (
            segment
            for table_dir in table_dirs
            for segment in TableVersion.latest(fs, table_dir).pieces
        )
        live_paths = {path for segment in segments for path in segment.live_paths}
        live_and_parent_paths = _include_parent_paths(live_paths)

        def find_unreferenced_paths(directory: str) -> Iterator[str]:
            for path in {
                f"{directory}/{name}" for name in fs.names_in(directory)
            } - live_paths:
                yield from (
                    find_unreferenced_paths(path)
                    if path in live_and_parent_paths
                    else [path]
                )

        return sorted(
            path
            for table_dir in table_dirs
            for path in find_unreferenced_paths(f"{table_dir}/data")
        )

    def path(self, *names: str) -> str:
        return "/".join((self.root, *names))


def _count_matches_per_file(
    scan_df: DataFrame, row_filter: Transform
) -> dict[str, int]:
    """Count matching rows in each file that has any. The result is bounded by Spark's file list."""
    if not scan_df.inputFiles():
        return {}
    matched_df = row_filter(scan_df.withColumn("_file", col("_metadata.file_path")))
    return dict(matched_df.groupBy("_file").count().collect())


def _include_parent_paths(paths: Iterable[str]) -> set[str]:
    return {
        prefix
        for path in paths
        for prefix in accumulate(path.split("/"), "{}/{}".format)
    }
