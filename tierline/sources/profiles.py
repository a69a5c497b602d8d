"""Stored profile documents.

Published profiles are JSON documents. They are parsed once into Spark's
binary `VARIANT` type, which keeps the distinction the scoring rules need:
a field can be missing, an explicit JSON null, a number, or a number written
as text. Unreadable documents (truncated JSON, or JSON that is not one
object) are reported with `ok = false` instead of failing the job.

The same parser reads documents written by `tierline.plans.publish`, so
exported result files can be fed straight back into calibration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

V = "_doc"


def parse_documents(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds the parsed document `_doc` (variant) and `ok` (valid JSON object).

    Valid JSON is an object if it opens with a brace, which is far cheaper to
    see than the type of the parsed value.
    """
    v = F.try_parse_json(F.col(body))
    is_object = F.col(V).isNotNull() & F.ltrim(F.col(body), F.lit(" \t\r\n")).startswith("{")
    return df.withColumns({V: v}).withColumn("ok", is_object)


def field(path: str, dtype: str) -> Column:
    """Value at a JSON path read as `dtype`; text that reads as the type is parsed, else null."""
    return F.try_variant_get(F.col(V), path, dtype)


def raw_field(path: str) -> Column:
    return F.variant_get(F.col(V), path, "variant")


def field_kind(path: str) -> Column:
    """'missing', 'null', 'string', 'number' or 'other' for the value at a path."""
    raw = raw_field(path)
    t = F.schema_of_variant(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def number_field(path: str, dtype: str) -> Column:
    """Value at a path only when it is a JSON number (text and null give null)."""
    return F.when(field_kind(path) == "number", field(path, dtype))


def read_profiles(store: DataFrame) -> DataFrame:
    """Typed profile rows from stored documents; one row per document.

    Numbers written as text are parsed; unparseable text, explicit null and
    missing fields give null. `is_null_net` flags an explicit JSON null at
    revenue.net. Columns of invalid documents are null.
    """
    p = parse_documents(store)
    ok = F.col("ok")

    def g(c: Column) -> Column:
        return F.when(ok, c)

    return p.select(
        "doc_id",
        "source_file",
        "ok",
        g(field("$.customer_code", "string")).alias("customer_code"),
        g(field("$.name", "string")).alias("name"),
        g(field("$.revenue.net", "decimal(18,2)")).alias("revenue_net"),
        F.when(ok, F.coalesce(F.is_variant_null(raw_field("$.revenue.net")), F.lit(False))).alias("is_null_net"),
        g(field("$.cycles", "int")).alias("cycles"),
        g(field("$.units.net", "decimal(18,4)")).alias("units_net"),
        g(field("$.payments.on_time_pct", "double")).alias("on_time_pct"),
        g(field("$.payments.late_7_pct", "double")).alias("late_7_pct"),
        g(field("$.brand_count", "int")).alias("brand_count"),
    )


def valid_documents(store: DataFrame) -> DataFrame:
    """Parsed documents that are valid JSON objects, with their code read from the body."""
    p = parse_documents(store).filter(F.col("ok"))
    return p.withColumn("body_code", field("$.customer_code", "string"))


REVENUE_NET = ("$.revenue.net", "decimal(18,2)")


def metric_columns(field: Callable[[str, str], Column] = field) -> dict[str, Column]:
    """Net units, brand count and punctuality of a parsed document, 0 where missing or unreadable.

    A brand count of 0 falls back to the length of the brand list. `field`
    reads the value at a path of the document as a type.
    """
    units = F.coalesce(field("$.units.net", "decimal(18,4)"), F.lit(0).cast(DecimalType(18, 4)))
    count = F.coalesce(field("$.brand_count", "int"), F.lit(0))
    listed = F.coalesce(F.size(field("$.brands", "array<variant>")), F.lit(0))
    punct = F.coalesce(field("$.payments.on_time_pct", "double"), F.lit(0.0)) + F.coalesce(
        field("$.payments.late_7_pct", "double"), F.lit(0.0)
    )
    return {
        "units_net": units.cast(DecimalType(18, 4)),
        "brand_count": F.when(count == 0, listed).otherwise(count).cast("int"),
        "punctuality": punct,
    }


def revenue_population(store: DataFrame) -> DataFrame:
    """doc_id, customer_code, name, revenue_net of documents whose net revenue is above 0."""
    return valid_documents(store).select(
        "doc_id",
        F.col("body_code").alias("customer_code"),
        field("$.name", "string").alias("name"),
        field(*REVENUE_NET).alias("revenue_net"),
    ).filter(F.col("revenue_net") > 0)


def metric_population(store: DataFrame) -> DataFrame:
    """Net units, brand count and punctuality of documents where any of them is above 0."""
    out = valid_documents(store).select(
        "doc_id",
        F.col("body_code").alias("customer_code"),
        *[c.alias(name) for name, c in metric_columns().items()],
    )
    return out.filter((F.col("units_net") > 0) | (F.col("brand_count") > 0) | (F.col("punctuality") > 0))


METRICS = ("revenue", "units", "brands", "punctuality")


def metric_values(store: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Long table (metric, value) of each metric's positive population; every document is parsed once."""
    return positive_values(valid_documents(store), metrics)


def positive_values(
    docs: DataFrame, metrics: tuple[str, ...] = METRICS, field: Callable[[str, str], Column] = field
) -> DataFrame:
    """(metric, value) of the chosen metrics of parsed documents, where above 0."""
    found = metric_columns(field)
    columns = {"revenue": field(*REVENUE_NET), "units": found["units_net"], "brands": found["brand_count"], "punctuality": found["punctuality"]}
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), columns[m].cast("double").alias("value")) for m in metrics])
    return docs.select(F.inline(pairs)).filter(F.col("value") > 0)
