"""CSV dialects of the raw extracts: inferred, trimmed-with-null-tokens, normalized and typed-by-name.

All readers parse on the executors. ``multi_line`` keeps quoted line breaks
inside values; it also makes each file one task, so large extracts should
arrive as many files (or set ``multi_line=False`` when no value holds a line
break, which lets Spark split files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, NumericType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

# Token the reader substitutes for an unquoted empty field. Keeping it apart
# from "" lets a quoted empty field ("") stay an empty string, not null.
_UNQUOTED_EMPTY = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _reader(spark: SparkSession, multi_line: bool = True):
    return (spark.read.option("header", True).option("multiLine", multi_line)
            .option("quote", '"').option("escape", '"')
            .option("nullValue", _UNQUOTED_EMPTY)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT))


def _clean_names(df: DataFrame) -> DataFrame:
    """Drop a byte-order mark that survived at the start of the first column name."""
    return df.toDF(*[c.lstrip("﻿") for c in df.columns])


def _timestamps_without_zone(df: DataFrame) -> DataFrame:
    """Inference yields zoned timestamps; the extracts' times carry no zone."""
    return df.select(*[F.col(f.name).cast(TimestampNTZType()).alias(f.name)
                       if isinstance(f.dataType, TimestampType) else F.col(f.name)
                       for f in df.schema.fields])


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read CSV with a header, inferring column types.

    Quoted commas, doubled quotes and line breaks stay inside values; an
    unquoted empty field is null and a quoted empty field is an empty string.
    """
    df = _reader(spark, multi_line).option("inferSchema", True).csv(path)
    return _timestamps_without_zone(_clean_names(df))


def read_csv_dialect(spark: SparkSession, path: str | Sequence[str], null_tokens: Sequence[str] = ("", "NULL"),
                     multi_line: bool = True) -> DataFrame:
    """Read plain or gzipped CSV with optional quotes as text, trimmed, with null tokens.

    Spaces outside quotes are skipped by the parser, every value is then
    trimmed, and a value that is empty or a null token becomes null. Case and
    inner spaces are kept; gzip is recognised by the ``.gz`` suffix.
    """
    df = _clean_names(_reader(spark, multi_line).option("ignoreLeadingWhiteSpace", True)
                      .option("ignoreTrailingWhiteSpace", True).csv(path))
    tokens = list(null_tokens)

    def clean(name: str):
        value = F.trim(F.col(name))
        return F.when(value.isNull() | value.isin(*tokens), F.lit(None).cast("string")).otherwise(value).alias(name)

    return df.select(*[clean(c) for c in df.columns])


def read_csv_normalized(spark: SparkSession, path: str | Sequence[str], multi_line: bool = True,
                        text_columns: Sequence[str] = ()) -> DataFrame:
    """Derive a table from CSV: file column order, lower-case names, inferred types.

    ``text_columns`` names columns, in any case, that are text whatever their
    values look like (zip prefixes, codes). Any other column inferred as numeric
    stays text when one of its values has a leading zero, because a number would
    lose it.
    """
    inferred = read_csv_inferred(spark, path, multi_line)
    text = _clean_names(_reader(spark, multi_line).csv(path))
    declared = {c.lower() for c in text_columns}
    keep_text = {f.name for f in inferred.schema.fields if f.name.lower() in declared}
    numeric = [f.name for f in inferred.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keep_text]
    if numeric:
        flags = text.select(*[F.max(F.col(c).rlike(r"^\s*[+-]?0[0-9]")).alias(c) for c in numeric]).first()
        keep_text |= {c for c in numeric if flags[c]}
    columns = []
    for f in inferred.schema.fields:
        if f.name in keep_text or isinstance(f.dataType, StringType):
            columns.append(F.col(f.name).alias(f.name.lower()))
        else:
            columns.append(F.col(f.name).cast(f.dataType).alias(f.name.lower()))
    return text.select(*columns)


class LoadRejected(ValueError):
    """A file holds a value that does not fit the declared schema."""


def load_csv_by_name(spark: SparkSession, path: str | Sequence[str], schema: StructType,
                     multi_line: bool = True) -> DataFrame:
    """Load CSV into ``schema``, binding columns by name regardless of case and order.

    Extra file columns are dropped. Every field of every record is checked
    against its target type in one pass before anything is returned, so a
    single bad value rejects the whole load even when the caller later reads
    only a count or a few columns. Malformed records fail the read as well.
    """
    raw = _clean_names(_reader(spark, multi_line).option("mode", "FAILFAST").csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise LoadRejected(f"columns missing from {path}: {missing}")
    source = {f.name: by_lower[f.name.lower()] for f in schema.fields}

    def misfit(field: StructField):
        value = F.col(source[field.name])
        unread = value.try_cast(field.dataType).isNull()
        if isinstance(field.dataType, DecimalType):  # the cast would round digits beyond the scale
            exact = value.try_cast(DecimalType(38, 18))
            unread = unread | ~exact.eqNullSafe(value.try_cast(field.dataType).cast(DecimalType(38, 18)))
        return value.isNotNull() & unread

    checks = [F.count_if(misfit(f)).alias(f.name) for f in schema.fields if not isinstance(f.dataType, StringType)]
    if checks:
        bad = raw.select(*checks).first().asDict()
        rejected = {name: n for name, n in bad.items() if n}
        if rejected:
            raise LoadRejected(f"values that do not fit their type in {path}: {rejected}")
    return raw.select(*[F.col(source[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV with a header per file, double-quote quoting and doubled inner quotes.

    Padding is kept, null is an empty field and an empty string is "".
    """
    writer = (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
