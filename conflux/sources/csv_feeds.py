"""Loading processor and registry CSV exports into typed raw tables.

Export format: comma separated, one header line, fields quoted when they hold a comma,
quote, newline or edge space, inner quotes doubled. An unquoted empty field is NULL and a
quoted empty field (``""``) is the empty string. Timestamps are ``yyyy-MM-dd HH:mm:ss``.
Columns bind by position; the header is skipped without being checked.

Every field is read as text and validated by one Spark pass, so no value is silently
coerced. A non-empty typed field must parse (an empty one loads as NULL): integers must be
optionally signed digits within 32 bits, timestamps must parse,
JSON must be one valid document, UUIDs must have 32 hex digits, booleans must use one of
the accepted words, strings must fit their declared length (an excess made only of spaces
is cut instead), and every line must have the header's number of fields.

Each export is first read as plain lines. If no line holds an odd number of quotes, no field
spans lines, so many tasks can parse the file; otherwise one task parses it whole.

A load parses each file once into a staging copy that carries, per row, the list of broken
rules. Only when no row of any file breaks a rule are the staged rows appended (or, for a
rebuild, written over) the raw tables, so a bad file writes nothing to the raw layer.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from conflux import schemas
from conflux.functions.columns import (
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    UUID_PATTERN,
    canonical_uuid,
    parse_boolean,
)
from conflux.functions.frames import row_counts, union_all
from conflux.operators.contracts import fit_to_length
from conflux.plans.parallel import run_all
from conflux.sources.tables import read_raw, table_path
from conflux.sources.versions import commit, write_part

CORRUPT = "_corrupt_record"
REJECTS = "__rejects"

# Reader options for the export format. nullValue is a character exports never contain
# alone, which makes only an unquoted empty field NULL while "" stays an empty string.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "encoding": "UTF-8",
}

TYPE_RULES = ("integer", "timestamp", "json", "uuid", "boolean", "field_count")


class LoadRejected(Exception):
    """Raised when any field of any export breaks a load rule; nothing was written."""

    def __init__(self, violations: list[tuple[str, str, str, int]]):
        self.violations = violations
        lines = ", ".join(f"{t}.{c} {r} x{n}" for t, c, r, n in violations[:20])
        super().__init__(f"load rejected: {lines}")


def text_schema(table: str) -> StructType:
    """The table's columns, all read as text, plus the corrupt-record column."""
    fields = [StructField(f.name, StringType(), True) for f in schemas.RAW_SCHEMAS[table].fields]
    return StructType([*fields, StructField(CORRUPT, StringType(), True)])


@dataclass(frozen=True)
class ExportLines:
    """Whether fields of an export span lines, and how many lines are blank if none does."""

    multiline: bool
    blank: int


def inspect_lines(spark: SparkSession, path: str) -> ExportLines:
    """Look through an export's lines, in as many tasks as its size calls for.

    Spark's parser skips blank lines, so they are counted here. Where fields span lines, a blank
    line may belong to a field, and none is counted.
    """
    odd, blank = spark.read.text(path).agg(*_line_counts()).first()
    return ExportLines(odd > 0, 0 if odd else blank)


def inspect_files(spark: SparkSession, paths: list[str]) -> dict[str, ExportLines]:
    """The same for each file on its own, by the file's path as Spark's metadata gives it."""
    counts = spark.read.text(paths).groupBy(F.col("_metadata.file_path").alias("file")).agg(*_line_counts())
    return {row.file: ExportLines(row.odd > 0, 0 if row.odd else row.blank) for row in counts.collect()}


def _line_counts() -> tuple[Column, Column]:
    """How many lines hold an odd number of quotes, and how many are blank."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return F.count_if(quotes % 2 == 1).alias("odd"), F.count_if(F.trim("value") == "").alias("blank")


def read_export_text(spark: SparkSession, path: str | list[str], table: str, multiline: bool = True) -> DataFrame:
    """Read an export (file, folder of files, or several of them) as text columns bound by position.

    ``multiline`` lets quoted fields span lines; one task then parses each file.
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .schema(text_schema(table))
        .csv(path)
    )


def _rule(failed: Column, column: str, rule: str) -> Column:
    return F.when(failed, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _is_one_json_value(c: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    The parser ignores what follows a complete value, so the text is parsed as the first
    element of an array, whose second element must be a known mark.
    """
    array = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"~end~"]')))
    return F.coalesce(F.try_variant_get(array, "$[1]", "string") == "~end~", F.lit(False))


def validate(text: DataFrame, table: str) -> DataFrame:
    """Typed columns of ``table`` plus ``__rejects``: the (column, rule) pairs a row breaks.

    A line with the wrong number of fields breaks only ``('*', 'field_count')``; its
    values are not checked further. Values that break a rule are NULL in the typed columns.
    """
    # JSON objects may repeat a key (the last value counts); such documents are valid.
    text.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    declared = schemas.RAW_SCHEMAS[table]
    limits = schemas.RAW_LENGTH_LIMITS.get(table, {})
    uuids = schemas.RAW_UUID_COLUMNS.get(table, ())
    jsons = schemas.RAW_JSON_COLUMNS.get(table, ())
    bad_line = F.col(CORRUPT).isNotNull()

    typed: list[Column] = []
    checks: list[Column] = [_rule(bad_line, "*", "field_count")]
    for field in declared.fields:
        c = F.col(field.name)
        present = c.isNotNull() & ~bad_line
        # Typed fields are checked only when non-empty; an empty one loads as NULL.
        filled = present & (c != F.lit(""))
        if isinstance(field.dataType, IntegerType):
            value = F.when(c.rlike(INTEGER_PATTERN), F.expr(f"try_cast(`{field.name}` AS INT)"))
            checks.append(_rule(filled & value.isNull(), field.name, "integer"))
        elif isinstance(field.dataType, TimestampNTZType):
            value = F.when(c.rlike(TIMESTAMP_PATTERN), F.expr(f"try_cast(`{field.name}` AS TIMESTAMP_NTZ)"))
            checks.append(_rule(filled & value.isNull(), field.name, "timestamp"))
        elif isinstance(field.dataType, BooleanType):
            value = parse_boolean(c)
            checks.append(_rule(filled & value.isNull(), field.name, "boolean"))
        elif field.name in uuids:
            value = F.when(c.rlike(UUID_PATTERN), canonical_uuid(c))
            checks.append(_rule(filled & value.isNull(), field.name, "uuid"))
        elif field.name in jsons:
            value = c
            checks.append(_rule(filled & ~_is_one_json_value(c), field.name, "json"))
        elif field.name in limits:
            limit = limits[field.name]
            value = fit_to_length(c, limit)
            checks.append(_rule(present & (F.char_length(value) > limit), field.name, "length"))
        else:
            value = c
        typed.append(F.when(~bad_line, value).cast(field.dataType).alias(field.name))
    # Spark compiles the checks but not the filter, so only rows that break a rule go through it.
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    rejects = F.when(F.coalesce(*checks).isNotNull(), broken).otherwise(F.array().cast("array<struct<column_name:string,rule:string>>"))
    return text.select(*typed, rejects.alias(REJECTS))


def reject_counts(validated: Mapping[str, DataFrame], rules: tuple[str, ...] | None = None) -> DataFrame:
    """``(table_name, column_name, rule, rejected)`` over validated exports."""
    frames = []
    for table, df in validated.items():
        exploded = df.where(F.size(REJECTS) > 0).select(F.explode(REJECTS).alias("r"))
        frames.append(
            exploded.groupBy(
                F.lit(table).alias("table_name"),
                F.col("r.column_name").alias("column_name"),
                F.col("r.rule").alias("rule"),
            ).agg(F.count(F.lit(1)).alias("rejected"))
        )
    out = union_all(frames)
    return out.where(F.col("rule").isin(*rules)) if rules else out


def _inspect_all(spark: SparkSession, exports: Mapping[str, str]) -> dict[str, ExportLines]:
    found: dict[str, ExportLines] = {}
    run_all({t: (lambda t=t, p=p: found.update({t: inspect_lines(spark, p)})) for t, p in exports.items()})
    return found


def check_types(spark: SparkSession, exports: Mapping[str, str]) -> DataFrame:
    """Fields of the exports that do not parse as their declared type, and bad lines."""
    lines = _inspect_all(spark, exports)
    validated = {t: validate(read_export_text(spark, p, t, lines[t].multiline), t) for t, p in exports.items()}
    blank = [(t, "*", "field_count", found.blank) for t, found in lines.items() if found.blank]
    rejected = reject_counts(validated, TYPE_RULES)
    if not blank:
        return rejected
    both = rejected.unionByName(spark.createDataFrame(blank, "table_name string, column_name string, rule string, rejected long"))
    return both.groupBy("table_name", "column_name", "rule").agg(F.sum("rejected").alias("rejected"))


def load_exports(
    spark: SparkSession,
    exports: Mapping[str, str],
    raw_folder: str,
    staging_folder: str,
    mode: str = "append",
    load_id: str | None = None,
) -> DataFrame:
    """Validate every export, then write all of them to the raw tables, or none.

    ``exports`` maps raw table names to export paths. ``mode`` is ``"append"`` (a load adds
    rows, loading twice adds them twice) or ``"overwrite"`` (the load replaces the tables).
    Returns ``(table_name, row_count)``: the rows written per table. Raises
    :class:`LoadRejected` when any field breaks a rule; the raw tables are then untouched.

    All tables change in one commit, so a load that fails or is stopped at any point adds nothing,
    and can be repeated. With a ``load_id``, a load that was already committed under it is not added
    again, which makes it safe to repeat a load whose outcome is unknown.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    staged_paths = {table: table_path(staging_folder, table) for table in exports}

    lines = _inspect_all(spark, exports)

    def stage_one(table: str) -> None:
        parsed = validate(read_export_text(spark, exports[table], table, lines[table].multiline), table)
        parsed.write.mode("overwrite").parquet(staged_paths[table])

    run_all({table: (lambda t=table: stage_one(t)) for table in exports})
    staged = {t: spark.read.parquet(p) for t, p in staged_paths.items()}
    violations = [
        (r.table_name, r.column_name, r.rule, int(r.rejected))
        for r in reject_counts(staged).orderBy("table_name", "column_name", "rule").collect()
    ]
    violations += [(t, "*", "field_count", found.blank) for t, found in lines.items() if found.blank]
    if violations:
        raise LoadRejected(violations)
    parts = run_all({t: (lambda t=t, df=df: write_part(df.drop(REJECTS), raw_folder, t)) for t, df in staged.items()})
    commit(spark, raw_folder, parts, replace=mode == "overwrite", label=load_id)
    return row_counts(staged)


def read_loaded(spark: SparkSession, raw_folder: str, table: str) -> DataFrame:
    """A raw table as loaded, with its declared column order and types."""
    return read_raw(spark, raw_folder, [table])[table]
