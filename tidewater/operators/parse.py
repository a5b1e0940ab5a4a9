"""Parsing and encoding of readings: ``"id ts vc"`` lines and JSON records.

All checks are Spark SQL expressions, so parsing runs inside whole-stage codegen
and invalid input is classified, not thrown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import any_integer, strict_integer
from tidewater.functions.text import space_split

OUTCOME_OK = "ok"


def classify_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``outcome`` and the parsed ``id``, ``ts``, ``vc`` of each line.

    Lines are split at every single space (trailing empty fields dropped). A line
    needs three fields; field 2 must be a signed 64-bit and field 3 a signed
    32-bit integer written as an optional sign and ASCII digits. Extra fields are
    ignored. The outcome is ``ok`` or the first failing check: ``missing_field``,
    ``bad_ts`` or ``bad_vc``.
    """
    fields = space_split(F.col(line))
    f2 = F.get(fields, 1)
    f3 = F.get(fields, 2)
    ts = strict_integer(f2, "bigint")
    vc = strict_integer(f3, "int")
    outcome = (
        F.when(F.size(fields) < 3, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_ts"))
        .when(vc.isNull(), F.lit("bad_vc"))
        .otherwise(F.lit(OUTCOME_OK))
    )
    return (
        df.withColumn("_fields", fields)
        .withColumn("outcome", outcome)
        .withColumn("id", F.get(F.col("_fields"), 0))
        .withColumn("ts", ts)
        .withColumn("vc", vc)
        .drop("_fields")
    )


def unique_lines(df: DataFrame) -> DataFrame:
    """One row per line (rows equal in ``seq`` are copies)."""
    return df.dropDuplicates(["seq"])


def parse_readings(df: DataFrame, line: str = "line") -> DataFrame:
    """Valid lines as typed readings ``(seq, id, ts, vc)``."""
    c = classify_lines(df, line)
    return c.where(F.col("outcome") == OUTCOME_OK).select("seq", "id", "ts", "vc")


def rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Invalid lines verbatim with the first reason they fail."""
    c = classify_lines(df, line)
    return c.where(F.col("outcome") != OUTCOME_OK).select("seq", line, F.col("outcome").alias("reason"))


def validation_report(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines per outcome with the first arriving example of each."""
    c = classify_lines(df, line)
    return c.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_lines"), F.min("seq").alias("first_seq"))


# JSON readings -------------------------------------------------------------

def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _whole_object(value: Column) -> Column:
    """The value as a variant if it is exactly one JSON object, or null."""
    # The parser stops after the first value. Followed by the text's own hash in an
    # array, a text that is anything but one value no longer yields that hash.
    mark = F.md5(value.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')))
    v = F.try_variant_get(pair, "$[0]", "variant")
    whole = (
        (F.try_variant_get(pair, "$[1]", "string") == mark)
        & F.try_variant_get(pair, "$[2]", "variant").isNull()
        & F.schema_of_variant(v).startswith("OBJECT")
    )
    return F.when(whole, v)


def json_reading(value: Column) -> Column:
    """Struct ``(id, ts, vc)`` of a JSON reading, or null when the value is not
    exactly one object whose ``id`` is a string, ``ts`` a 64-bit JSON integer and
    ``vc`` a 32-bit JSON integer (no quotes, fraction or exponent). Member order,
    white space and extra members do not matter."""
    v = _whole_object(value)
    ok = (
        (_member_type(v, "id") == F.lit("STRING"))
        & (_member_type(v, "ts") == F.lit("BIGINT"))
        & (_member_type(v, "vc") == F.lit("BIGINT"))
        & F.try_variant_get(v, "$.vc", "int").isNotNull()
    )
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(
            F.variant_get(v, "$.id", "string").alias("id"),
            F.variant_get(v, "$.ts", "bigint").alias("ts"),
            F.variant_get(v, "$.vc", "int").alias("vc"),
        ),
    )


def odd_json_reading(value: Column) -> Column:
    """Like ``json_reading``, but ``ts`` and ``vc`` may be quoted, with a sign and digits of any script."""
    v = _whole_object(value)

    def number(name: str, type_name: str) -> Column:
        text = F.try_variant_get(v, f"$.{name}", "string")
        return F.when(_member_type(v, name).isin("STRING", "BIGINT"), any_integer(text, type_name))

    id_ = F.when(_member_type(v, "id") == "STRING", F.try_variant_get(v, "$.id", "string"))
    return F.struct(id_.alias("id"), number("ts", "bigint").alias("ts"), number("vc", "int").alias("vc"))


def odd_line_reading(line: Column) -> Column:
    """Struct ``(id, ts, vc)`` of a line whose fields stand between runs of spaces, tabs and commas,
    with digits of any script. What can't be read is null."""
    fields = F.split(F.regexp_replace(line, "^[ \\t,]+", ""), "[ \\t,]+")
    return F.struct(
        F.get(fields, 0).alias("id"), any_integer(F.get(fields, 1), "bigint").alias("ts"), any_integer(F.get(fields, 2), "int").alias("vc")
    )


def parse_json_readings(df: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Accepted readings ``(kafka_partition, kafka_offset, id, ts, vc)`` and the
    rejected records with their partition and offset."""
    t = df.withColumn("_r", json_reading(F.col(value)))
    good = t.where(F.col("_r").isNotNull()).select(
        "kafka_partition", "kafka_offset", "_r.id", "_r.ts", "_r.vc"
    )
    bad = t.where(F.col("_r").isNull()).select("kafka_partition", "kafka_offset", value)
    return good, bad


def to_json_record(*columns: str) -> Column:
    """Compact JSON object of ``columns`` in the given order; strings escaped for
    quote, backslash and control characters, other characters kept."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
