"""Headered CSV exports of the run log, learner attempts and catalogue, read into their typed tables.

Columns are taken by header name, so order and extra columns do not matter.
Quoted fields may hold commas, doubled quotes and line breaks. Files are read as
plain lines by as many tasks as their size calls for. A line begins a record if
the quotes before it in the file are even in number. So the quotes of each split are counted first, which
tells the task that reads a split whether it begins within quotes. That task puts the lines of each record
together as it reads them; only records that lie in several splits are shuffled.
A whole field equal to one of the standard missing-value tokens becomes NULL;
booleans written True/False, 1/0 or 1.0/0.0 are restored. The result then goes
through the same typing as the parquet load.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorscope.sources.tables import RAW_INTERACTIONS, RAW_PROBLEM_BANK, RAW_RUNS, type_interactions, type_problem_bank, type_runs

# The standard missing-value tokens of CSV exports (pandas' default NA list).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def _boolean(c: Column) -> Column:
    lowered = F.lower(c)
    return (
        F.when(lowered.isin("true", "1", "1.0"), F.lit(True))
        .when(lowered.isin("false", "0", "0.0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def _typed_field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return _boolean(c)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Integers may be exported as floats: '3.0' keeps every digit, '1e+16' passes through a double.
        number = c.try_cast("double")
        whole = F.regexp_replace(c, r"^(\s*[+-]?[0-9]+)\.0*\s*$", "$1").try_cast(dtype)
        return F.coalesce(c.try_cast(dtype), whole, F.when(number % 1 == 0, number.try_cast(dtype)))
    if isinstance(dtype, T.DoubleType):
        return c.try_cast("double")
    return c


#: Columns of records put together from lines.
_PARTS = pa.schema([("value", pa.string()), ("file", pa.string()), ("split", pa.int64()), ("begun", pa.bool_())])


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of splits whose lines come in file order, each split with whether it is ``open``: begins within quotes.

    Whole records have no ``file``. Parts of records that reach beyond the split carry their place and whether the record begins there.
    """
    here, inside, begun, held = None, False, True, []

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"value": ["\n".join(held)], "file": [here[0]], "split": [here[1]], "begun": [begun]}, _PARTS)

    def whole(values: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([values, *(pa.nulls(len(values), f.type) for f in list(_PARTS)[1:])], schema=_PARTS)

    for batch in batches:
        values, files, splits, opened = (batch.column(name) for name in ("value", "file", "split", "open"))
        odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False) % 2
        turns = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(turns) + 1).tolist(), len(values)] if len(values) else []
        for a, b in zip(edges, edges[1:]):
            if (files[a].as_py(), splits[a].as_py()) != here:
                if held:
                    yield part()
                here, inside, held = (files[a].as_py(), splits[a].as_py()), opened[a].as_py(), []
                begun = not inside
            after = (np.cumsum(odd[a:b]) + inside) % 2 == 1
            alone = ~after & (odd[a:b] == 0)
            yield whole(values[a:b].filter(pa.array(alone)))
            several, joined = np.flatnonzero(~alone), []
            for line, still in zip(values[a:b].take(pa.array(several)).to_pylist(), after[several].tolist()):
                held.append(line)
                if not still:
                    if begun:
                        joined.append("\n".join(held))
                    else:
                        yield part()
                    begun, held = True, []
            yield whole(pa.array(joined, pa.string()))
            inside = bool(after[-1])
    if held:
        yield part()


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files, headers included, as ``value``: its lines as they stand in the file."""
    # Ship the function by value so Python workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, 0))
    splits = splits.select("file", "split", ((so_far - F.col("quotes")) % 2 == 1).alias("open"), (so_far % 2 == 1).alias("unfinished"))

    def put_together(of: DataFrame) -> DataFrame:
        # a broadcast leaves the lines in their order; it has one row per split
        read = lines.join(F.broadcast(of.select("file", "split", "open")), ["file", "split"])
        return read.mapInArrow(_put_together, "value string, file string, split long, begun boolean")

    parts = put_together(splits.where(F.col("open") | F.col("unfinished"))).where(F.col("file").isNotNull())
    in_file = Window.partitionBy("file").orderBy("split", "begun")
    parts = parts.withColumn("record", F.sum(F.col("begun").cast("int")).over(in_file))
    in_order = F.array_sort(F.collect_list(F.struct("split", "begun", "value")))
    joined = parts.groupBy("file", "record").agg(F.array_join(F.transform(in_order, lambda p: p["value"]), "\n").alias("value"))
    records = put_together(splits).where(F.col("file").isNull()).select("value").union(joined.select("value"))
    return records.select(F.regexp_replace("value", "^\ufeff|\r$", "").alias("value"))


def _read(spark: SparkSession, path: str, schema: T.StructType, typed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    header = spark.read.options(header=True, **options).csv(path).columns
    fields = ", ".join("`" + name.replace("`", "``") + "` string" for name in header)
    parsed = F.from_csv("value", fields, options | {"multiLine": "true", "emptyValue": ""})
    raw = _records(spark, path).where("value <> ''").select(parsed.alias("r")).select("r.*")
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        field = F.col(f"`{f.name}`")
        nulled = F.when(~field.isin(NA_TOKENS), field)
        cols.append(_typed_field(nulled, f.dataType).alias(f.name))
    is_header = [F.col(f"`{f.name}`").eqNullSafe(F.lit(f.name)) for f in schema.fields]  # each file repeats it
    return typed(raw.where(~reduce(and_, is_header)).select(*cols))


def read_runs_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed run table from one or more headered CSV files."""
    return _read(spark, path, RAW_RUNS, type_runs)


def read_interactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed attempt table from one or more headered CSV files."""
    return _read(spark, path, RAW_INTERACTIONS, type_interactions)


def read_problem_bank_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed catalogue from one or more headered CSV files."""
    return _read(spark, path, RAW_PROBLEM_BANK, type_problem_bank)
