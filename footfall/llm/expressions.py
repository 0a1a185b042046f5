"""Column expressions for per-document text processing with Spark built-in functions, in near-linear time."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def text_tag() -> Column:
    """Return a hash of the text to distinguish different texts that share a ``doc_id``."""
    return F.hash(text_or_empty()).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``stop`` (exclusive). Unlike ``sequence``, never descends."""
    return F.when(stop > start, F.sequence(F.lit(start), stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array, such as a running sum or maximum.

    The stride doubles on each pass. Appending to an array in a fold would take quadratic time.
    """

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(items: Column) -> Column:
        strides = F.filter(
            F.expr("transform(sequence(0, 30), n -> shiftleft(1, n))"),
            lambda n: n < F.size(items),
        )
        return F.aggregate(strides, items, apply_stride)

    return let(values.cast("array<int>"), scan)


def unpack_struct(struct_col: str, field_names: Iterable[str]) -> list[Column]:
    """Return struct fields as columns, even if their names contain special characters."""
    return [F.col(struct_col)[name].alias(name) for name in field_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` to ``df``, replacing any existing columns with the same names.

    The struct is evaluated once per row: the generator stops predicate pushdown from duplicating the expression in
    downstream filters on its fields.
    """
    packed_df = df.select(
        F.struct("*").alias("given"),
        F.explode_outer(F.array(struct_col)).alias("result"),
    )
    new_fields = packed_df.schema["result"].dataType.fieldNames()
    input_cols = unpack_struct(
        "given", (name for name in df.columns if name.lower() not in new_fields)
    )
    return packed_df.select(*input_cols, "result.*")
