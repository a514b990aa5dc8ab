"""Tables of one folder that change together, in single steps that readers see whole or not at all.

Data is written to new folders (``<folder>/<table>/part=<id>``), which nobody reads yet. A commit
then adds one small file to ``<folder>/commits`` that names, for any number of tables, the parts to
add and the parts to drop. Readers follow the commits, so a table is always the sum of its live
parts: a writer that stops halfway leaves it as it was, a reader keeps the parts it started with,
and six tables can be loaded as one.

Appends may be committed side by side. If two writers drop the same part, the first commit counts
and the other one raises :class:`ConcurrentChange`. A commit may carry a label; a second one with
the same label changes nothing, so a job that is repeated after a crash adds its rows only once.

Nothing is deleted here. :func:`dropped_parts` lists the folders that no table needs any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT = "number long, id string, label string, changes array<struct<name: string, added: array<string>, dropped: array<string>>>"
PART = "part"


class ConcurrentChange(RuntimeError):
    """Another writer replaced the same data first; nothing of this change counts."""


@dataclass
class History:
    """The live parts of each table after all commits, and what led to them."""

    live: dict[str, list[str]] = field(default_factory=dict)
    dropped: dict[str, list[str]] = field(default_factory=dict)
    labels: set[str] = field(default_factory=set)
    counted: set[str] = field(default_factory=set)
    last: int = 0


def history(spark: SparkSession, folder: str) -> History:
    """Follow the commits of ``folder`` in order; a folder without any has no tables."""
    found = History()
    try:
        commits = spark.read.schema(_COMMIT).json(f"{folder.rstrip('/')}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return found
    for commit in sorted(commits, key=lambda c: (c.number, c.id)):
        found.last = commit.number
        if any(part not in found.live.get(c.name, ()) for c in commit.changes for part in c.dropped):
            continue
        found.counted.add(commit.id)
        if commit.label is not None:
            found.labels.add(commit.label)
        for change in commit.changes:
            kept = [part for part in found.live.get(change.name, ()) if part not in change.dropped]
            found.live[change.name] = kept + change.added
            found.dropped.setdefault(change.name, []).extend(change.dropped)
    return found


def new_part(folder: str, name: str) -> str:
    """A path for new data of table ``name``; it counts once committed."""
    return f"{folder.rstrip('/')}/{name}/{PART}={uuid.uuid4().hex}"


def write_part(df: DataFrame, folder: str, name: str) -> str:
    """Write new data of table ``name``, to be committed by the caller; returns its path."""
    path = new_part(folder, name)
    df.write.parquet(path)
    return path


def _part_id(path: str) -> str:
    return path.rstrip("/").rpartition(f"{PART}=")[2]


def commit(
    spark: SparkSession,
    folder: str,
    added: Mapping[str, str],
    dropped: Mapping[str, Iterable[str]] | None = None,
    replace: bool = False,
    label: str | None = None,
) -> bool:
    """Make written parts (table name to path) live, in one step for all tables.

    ``dropped`` names part ids that go in the same step; ``replace`` drops all that the added tables
    hold now. Returns False, and changes nothing, if ``label`` was committed before.
    """
    before = history(spark, folder)
    if label is not None and label in before.labels:
        return False
    gone = {name: list(parts) for name, parts in (dropped or {}).items()}
    if replace:
        gone.update({name: before.live.get(name, []) for name in added})
    own = uuid.uuid4().hex
    changes = [(name, [_part_id(added[name])] if name in added else [], gone.get(name, [])) for name in {**added, **gone}]
    row = spark.createDataFrame([(before.last + 1, own, label, changes)], _COMMIT)
    # One file, which appears under its name in one step.
    row.coalesce(1).write.mode("append").json(f"{folder.rstrip('/')}/commits")
    if any(gone.values()) and own not in history(spark, folder).counted:
        raise ConcurrentChange(f"{', '.join(gone)} in {folder}")
    return True


def read_parts(
    spark: SparkSession, folder: str, name: str, parts: Iterable[str], schema: StructType | None = None, extra: Iterable[str] = ()
) -> DataFrame:
    """The given parts of a table as one, partition columns included.

    ``extra`` names further columns: ``part``, the part's id, or fields of Spark's file metadata.
    """
    base = f"{folder.rstrip('/')}/{name}"
    reader = spark.read.option("basePath", base)
    df = (reader.schema(schema) if schema else reader).parquet(*(f"{base}/{PART}={p}" for p in parts))
    return df.select(*(schema.fieldNames() if schema else [c for c in df.columns if c != PART]), *extra)


def dropped_parts(spark: SparkSession, folder: str) -> list[str]:
    """Folders of parts that were replaced. They can be removed once no reader started before that is left."""
    return [f"{folder.rstrip('/')}/{name}/{PART}={p}" for name, parts in history(spark, folder).dropped.items() for p in parts]
