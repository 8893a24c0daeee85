"""Transactional Parquet tables that prevent partial or duplicate writes on failure or retry.

Each write goes to a new folder and is committed by an empty marker file that names that folder.
Nothing is overwritten, so a job can replace a table while reading it. The commit log is paginated
and tags are looked up by name, so no operation has to list the full commit history.

    <table>/commit=0000000001-base-<attempt>/part-*.parquet
    <table>/_commits/<page>/0000000001-base-<attempt>
    <table>/_tags/<tag>/0000000001-base-<attempt>
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, substring
from pyspark.sql.types import StructType

from tallygate import filesystem
from tallygate.operators.grouping import aggregate_per_key
from tallygate.operators.pruning import SMALL_PAGE_OPTIONS, prune_by_ids

BASE, DELTA = "base", "delta"
MAX_UNCOMPACTED_COMMITS = 48
COMMITS_PER_PAGE = 64

_COMMIT_NUMBER_WIDTH = 10


class _Commit(NamedTuple):
    number: int
    kind: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> "_Commit":
        number, kind, attempt = name.split("-")
        return cls(int(number), kind, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:0{_COMMIT_NUMBER_WIDTH}}-{self.kind}-{self.attempt}"


def _get_retained_commit_count() -> int:
    """Return how many recent commit numbers compaction skips, since writers may be using them."""
    return max(1, MAX_UNCOMPACTED_COMMITS // 3)


def read_partitions(
    spark: SparkSession, root: str, schema: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given partition folders under `root`, or return an empty DataFrame if none."""
    spark_schema = StructType.fromDDL(schema)
    if not folders:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in spark_schema
        )
        return spark.range(0).limit(0).select(*null_cols)
    reader = spark.read.schema(spark_schema).option("basePath", root)
    return reader.parquet(*map(filesystem.escape_glob, folders)).select(
        *spark_schema.names
    )


class Table:
    """A merge-on-read table made up of its latest base commit and all subsequent deltas.

    With a `key`, later rows supersede earlier ones; keys must be unique within each write.
    Rows are sorted by the optional string column `lookup_by`, so `lookup` can skip most data.
    Columns missing from older files are read as null, or as their value in `defaults`.

    A `tag`, such as a batch ID, makes a write idempotent: if the tag is already committed, the
    write is skipped. Either way it returns the rows stored under the tag. Appends may run
    concurrently, as may upserts of disjoint keys. `replace` requires exclusive access.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, object] | None = None,
        lookup_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.defaults = dict(defaults or {})
        self.lookup_by = lookup_by
        self._fields = StructType.fromDDL(schema)
        self._own_commits: set[_Commit] = set()

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with the given rows."""
        return self._merged([self._tagged(tag) or self._write(rows, BASE, tag)])

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows to the table."""
        return self._merged([self._tagged(tag) or self._write(rows, DELTA, tag)])

    def upsert(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Insert or update rows by key. Existing data is rewritten only by periodic compaction."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        commit = self._tagged(tag)
        if commit is None:
            self.compact_if_due()
            commit = self._write(rows, DELTA, tag)
            # Recommit if concurrent writers are so far ahead that compaction may have missed it.
            while self._last_number() >= commit.number + _get_retained_commit_count():
                commit = self._write(self._merged([commit]), DELTA)
        return self._merged([commit])

    def compact_if_due(self) -> None:
        """Compact older commits into one base commit once `MAX_UNCOMPACTED_COMMITS` is reached."""
        if len(self._live()) < MAX_UNCOMPACTED_COMMITS:
            return
        cutoff = self._last_number() - _get_retained_commit_count()
        if older_commits := [
            commit for commit in self._live() if commit.number <= cutoff
        ]:
            df = self._merged(older_commits)
            df = df.repartitionByRange(self.lookup_by) if self.lookup_by else df
            self._write(df, BASE, number=cutoff)

    def free_replaced(self) -> list[str]:
        """Delete superseded commit folders written by this instance, and return their paths."""
        superseded_commits = self._own_commits - set(self._live())
        for commit in superseded_commits:
            filesystem.remove_own_folder(self.spark, self._folder(commit))
            self._own_commits.remove(commit)
        return sorted(map(self._folder, superseded_commits))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._merged(self._live())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows whose `lookup_by` is in `keys_df`; nearby rows may be included."""
        return self._merged(self._live(), keys_df)

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows written under a tag."""
        return self._merged(list(filter(None, [self._tagged(tag)])))

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._tagged(tag) is not None

    def folders(self) -> list[str]:
        """Return the commit folders that make up the current snapshot."""
        return list(map(self._folder, self._live()))

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _page(self, number: int) -> str:
        return f"{self.path}/_commits/{number}"

    def _marker(self, commit: _Commit) -> str:
        return f"{self._page(commit.number // COMMITS_PER_PAGE)}/{commit.name}"

    def _tagged(self, tag: str | None) -> _Commit | None:
        if tag is None:
            return None
        if not re.fullmatch(r"[A-Za-z0-9_]+", tag):
            raise ValueError(
                f"a tag has only letters, digits and underscores, unlike {tag!r}"
            )
        attempts = map(
            _Commit.named, filesystem.children(self.spark, f"{self.path}/_tags/{tag}")
        )
        return next(
            (c for c in attempts if filesystem.exists(self.spark, self._marker(c))),
            None,
        )

    def _newest_first(self) -> Iterator[_Commit]:
        def is_page_missing(page: int) -> bool:
            return not filesystem.exists(self.spark, self._page(page))

        upper_bound = 1
        while not is_page_missing(upper_bound):
            upper_bound *= 2
        page_count = bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_page_missing
        )
        for page in reversed(range(page_count)):
            commits = map(
                _Commit.named, filesystem.children(self.spark, self._page(page))
            )
            yield from sorted(
                commits, key=lambda c: (c.number, c.kind == BASE), reverse=True
            )

    def _last_number(self) -> int:
        return next((commit.number for commit in self._newest_first()), 0)

    def _live(self) -> list[_Commit]:
        live_commits = []
        for commit in self._newest_first():
            live_commits.append(commit)
            if commit.kind == BASE:
                break
        return live_commits

    def _merged(
        self, commits: Sequence[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        folders = list(map(self._folder, commits))
        df = read_partitions(
            self.spark, self.path, f"{self.schema}, commit string", folders
        )
        if commits and keys_df is not None:
            df = prune_by_ids(df, keys_df, self.lookup_by)
        if self.key and len(commits) > 1:
            values = struct(
                *(name for name in self._fields.names if name not in self.key)
            )
            commit_number = substring("commit", 1, _COMMIT_NUMBER_WIDTH).cast("long")
            latest_df = aggregate_per_key(
                df, self.key, max_by(values, commit_number).alias("_newest")
            )
            df = latest_df.select(*self.key, "_newest.*")
        df = df.select(*self._fields.names)
        return df.fillna(self.defaults) if self.defaults else df

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str | None = None,
        number: int | None = None,
    ) -> _Commit:
        commit = _Commit(number or self._last_number() + 1, kind, uuid.uuid4().hex[:12])
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self._fields)
        )
        writer = typed_df.write
        if self.lookup_by:
            writer = typed_df.sortWithinPartitions(self.lookup_by).write.options(
                **SMALL_PAGE_OPTIONS
            )
        writer.parquet(self._folder(commit), partitionBy=self.partition_by)
        if tag is not None:
            filesystem.touch(self.spark, f"{self.path}/_tags/{tag}/{commit.name}")
        filesystem.touch(self.spark, self._marker(commit))
        self._own_commits.add(commit)
        return commit
