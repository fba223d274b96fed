"""Exact duplicates by sorting the corpus on its content.

Sampled splitters range-partition the documents by their normalised text, each
partition is sorted (spilling to disk as needed), and every text is compared in
full with its neighbour. The id is part of the splitters, so a group of copies of
any size is spread over as many partitions as it fills. A run that goes on across
a partition border is joined again by the SHA-256 of the texts at the border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.words import BLANKS
from stockrecon.sinks.tables import stored

#: Characters of the text in a splitter; a hash of the whole text follows them.
SPLITTER_CHARS = 48
RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _label_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``__text`` of a sorted partition by its partition, run and start of run."""
    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index("__text")
        text = batch.column(at)
        starts = np.ones(batch.num_rows, bool)
        starts[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        starts[0] = text[0].as_py() != last
        runs = run + np.cumsum(starts)
        run, last = int(runs[-1]), text[-1].as_py()
        rest = [i for i in range(batch.num_columns) if i != at]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in rest), pa.array(np.full(len(runs), part, np.int32)),
             pa.array(runs.astype(np.int64)), pa.array(starts)],
            [*(batch.schema.names[i] for i in rest), "__part", "__run", "__first"])


def _continued(rows: DataFrame) -> DataFrame:
    """For each partition whose first run continues an earlier one: where that run began."""
    borders = rows.groupBy("__part").agg(
        F.min_by("text_sha256", "__run").alias("head"), F.max_by("text_sha256", "__run").alias("tail"),
        F.max("__run").alias("last"))
    order = Window.orderBy("__part")  # one row for each partition
    goes_on = F.coalesce(F.lag("tail").over(order) == F.col("head"), F.lit(False))
    begun = F.when(~F.col("goes_on") | (F.col("last") > 0), F.struct("__part", "last"))
    return (borders.withColumn("goes_on", goes_on)
            .withColumn("root", F.last(begun, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .where("goes_on")
            .select("__part", F.lit(0).cast("long").alias("__run"), F.col("root.__part").alias("__root_part"),
                    F.col("root.last").alias("__root_run")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """One row per input row: ``carry`` (default: all columns) and the verdict on it.

    Texts are equal when they are identical after ``normalised``. ``keep_id`` is the
    smallest id of the group, ``kept`` marks the one row that stays, ``group_size``
    counts its rows and ``text_sha256`` is the digest of the normalised text.
    Null ids sort last; of rows equal in id and text any one stays. Columns of ``docs``
    named like a result column are replaced. An empty table gives an empty result.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in RESULT_COLUMNS]
    text = F.col("__text")
    head, whole = F.substring(text, 1, SPLITTER_CHARS), F.xxhash64(text)
    rows = (docs.select(*carry, F.col(id_col).alias("__id"), normalised(F.col(text_col)).alias("__text"))
            .withColumns({"__head": head, "__hash": whole}))
    by = ["__head", "__hash", F.col("__id").asc_nulls_last()]
    ordered = (rows.repartitionByRange(*by).sortWithinPartitions("__head", "__hash", "__text", by[-1])
               .drop("__head", "__hash").withColumn("text_sha256", F.sha2("__text", 256)))
    fields = [f for f in ordered.schema.fields if f.name != "__text"]
    schema = T.StructType([*fields, T.StructField("__part", T.IntegerType()), T.StructField("__run", T.LongType()),
                           T.StructField("__first", T.BooleanType())])
    labelled = stored(ordered.mapInArrow(_label_runs, schema), "content-sort")

    at = ["__part", "__run"]
    labelled = labelled.join(F.broadcast(_continued(labelled)), at, "left")
    for name in at:
        labelled = labelled.withColumn(f"__group{name}", F.coalesce(name.replace("__", "__root_"), name))
    group = ["__group__part", "__group__run"]
    copies = (labelled.groupBy(*group).agg(F.min("__id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return (labelled.join(copies, group, "left")
            .select(*carry, F.coalesce("keep_id", "__id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("__first") & F.col("__root_part").isNull()).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their copies, with their own columns."""
    marked = find_copies(docs.select(F.struct(*docs.columns).alias("__row"), F.col(id_col).alias("__key"),
                                     F.col(text_col).alias("__body")), "__key", "__body", ["__row"])
    return marked.where("kept").select("__row.*")
