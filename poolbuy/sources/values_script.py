"""Read and write SQL dump scripts with one ``INSERT INTO table VALUES (...),(...);`` statement per line.

Lines are independent of each other, so they are parsed in the tasks that read them, using Spark's built-in
regular expressions and casts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from poolbuy.functions import any_null, first_that_applies, total
from poolbuy.operators.frames import union_all
from poolbuy.operators.ordered import with_window_measures, sum_before
from poolbuy.schema import BASE_TABLES, TEXT, TIME, Table
from poolbuy.sources.scratch import materialize_with_metrics

# All repetition is possessive, so matching takes linear time and cannot overflow the stack on long lines.
_STRING = r"'(?:[^'\\]++|\\.|'')*+'"
_VALUE = rf"(?:NULL|-?[0-9]++(?:\.[0-9]++)?|{_STRING})"
_TUPLE = rf"\({_VALUE}(?:,{_VALUE})*+\)"
_INSERT_PREFIX = (
    rf"\AINSERT INTO ({'|'.join(table.name for table in BASE_TABLES)}) VALUES "
)
_STATEMENT = rf"{_INSERT_PREFIX}{_TUPLE}(?:,{_TUPLE})*+;\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Rows whose keys differ only in this many low bits are batched into one statement, so each has at most 512 rows.
_STATEMENT_KEY_BITS = 9


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of part files in parallel, returning ``line_id`` (1-based) and ``line_text``."""
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
        "value",
    )
    numbered_df = with_window_measures(
        lines_df,
        [],
        ["file_name", "file_block_start", "place"],
        before=sum_before(lit(1)),
    )
    return numbered_df.selectExpr("before + 1 AS line_id", "value AS line_text")


def write_script(tables: Mapping[Table, DataFrame], folder: str) -> dict[str, int]:
    """Write the distinct serializable rows to a new folder of text part files and return row counts per table.

    With part files sorted by name, statements follow the order of ``tables`` and then key order.
    """
    tuples_df = union_all(
        df.filter(_is_serializable(table)).select(
            lit(index).alias("turn"),
            shiftright(table.key, _STATEMENT_KEY_BITS).alias("block"),
            struct(
                col(table.key).alias("key"), _format_tuple(table).alias("text")
            ).alias("tuple"),
        )
        for index, (table, df) in enumerate(tables.items())
    )
    statements_df = tuples_df.groupBy("turn", "block").agg(
        sort_array(collect_set("tuple"))["text"].alias("tuples")
    )
    names = [table.name for table in tables]
    metrics = {
        name: total(when(col("turn") == index, size("tuples")))
        for index, name in enumerate(names)
    }
    statements_df, counts = materialize_with_metrics(statements_df, **metrics)
    text = format_string(
        "INSERT INTO %s VALUES (%s);",
        lit(names)[col("turn")],
        array_join("tuples", "),("),
    )
    statements_df.orderBy("turn", "block").select(text).write.text(folder)
    return counts


def get_unexported_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return what ``write_script`` omits: unserializable rows, and the optional values of ``in_script`` rows by key."""
    in_script = col("in_script")
    has_optional = expr(
        " OR ".join(["false", *(f"{column} IS NOT NULL" for column in table.optional)])
    )
    return (
        df.withColumn("in_script", _is_serializable(table))
        .filter(~in_script | has_optional)
        .withColumns(
            {column: when(~in_script, col(column)) for column in table.required[1:]}
        )
        .distinct()
    )


def parse(lines_df: DataFrame) -> DataFrame:
    """Parse each statement into one row per tuple, or one row with ``tuple_no`` 0 if malformed. Skip other lines.

    ``outcome`` is ``ok``, ``bad_value`` or ``bad_syntax``. A valid tuple has its typed row in the struct column
    named after its table, and its values as text in ``row_values``. Invalid rows keep their raw input in ``text``.
    """
    statements_df = lines_df.withColumn(
        "table_name", regexp_extract("line_text", _INSERT_PREFIX, 1)
    ).filter("table_name <> ''")
    tuples = when(
        col("line_text").rlike(f"(?s){_STATEMENT}"),
        _extract_matches("line_text", _TUPLE),
    )
    typed_df = (
        statements_df.select("*", posexplode_outer(tuples).alias("index", "tuple"))
        # Keep the full line only for malformed statements, to avoid duplicating it for every tuple.
        .selectExpr(
            "line_id",
            "coalesce(index + 1, 0) AS tuple_no",
            "table_name",
            "coalesce(tuple, line_text) AS text",
        )
        .withColumn(
            "literals", when(col("tuple_no") > 0, _extract_matches("text", _VALUE))
        )
        .withColumn("contents", transform("literals", _unquote))
        .withColumns({table.name: _cast_row(table) for table in BASE_TABLES})
    )
    is_valid = greatest(
        *(
            ~any_null(f"{table}.{column}" for column in table.required)
            for table in BASE_TABLES
        )
    )
    outcome = first_that_applies(
        {"bad_syntax": col("tuple_no") == 0, "ok": is_valid}, "bad_value"
    )
    return typed_df.withColumn("outcome", outcome).selectExpr(
        "line_id",
        "tuple_no",
        "table_name",
        "outcome",
        "IF(outcome = 'ok', array_join(contents, '|'), NULL) AS row_values",
        "IF(outcome = 'ok', NULL, text) AS text",
        *(table.name for table in BASE_TABLES),
    )


def extract_table_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Return the valid rows for ``table`` in its declared schema. Optional columns are null, as scripts omit them."""
    return (
        parsed_df.filter(f"table_name = '{table}' AND outcome = 'ok'")
        .select(f"{table}.*")
        .to(table.schema)
    )


def _is_serializable(table: Table) -> Column:
    """Check that required columns have no nulls or line breaks, and that their timestamps are whole seconds."""
    is_valid = ~any_null(table.required)
    for column in table.required:
        if table.columns[column] == TEXT:
            is_valid &= ~col(column).contains("\n") & ~col(column).contains("\r")
        elif table.columns[column] == TIME:
            is_valid &= col(column).cast("string").rlike(_TIME)
    return is_valid


def _format_tuple(table: Table) -> Column:
    def format_literal(column: str) -> Column:
        text = col(column).cast("string")
        quoted = concat(lit("'"), regexp_replace(text, r"['\\]", "$0$0"), lit("'"))
        return quoted if table.columns[column] in (TEXT, TIME) else text

    return concat_ws(",", *map(format_literal, table.required))


def _extract_matches(column: str, pattern: str) -> Column:
    return regexp_extract_all(column, lit(f"(?s){pattern}"), 0)


def _unquote(literal: Column) -> Column:
    """Unquote a string literal, where a quote or backslash escapes the next character. Leave other literals as is."""
    inner = substring(literal, 2, length(literal) - 2)
    return when(
        literal.startswith("'"), regexp_replace(inner, r"(?s)['\\](.)", "$1")
    ).otherwise(literal)


def _cast_row(table: Table) -> Column:
    """Cast the tuple to a row of ``table``. Values that are invalid for their column's type become null."""
    values = (
        _cast_value(index, table.columns[column]).alias(column)
        for index, column in enumerate(table.required)
    )
    return when(
        expr(f"table_name = '{table}' AND size(literals) = {len(table.required)}"),
        struct(*values),
    )


def _cast_value(index: int, data_type: DataType) -> Column:
    string_value = expr(
        f"IF(startswith(literals[{index}], chr(39)), contents[{index}], NULL)"
    )
    if data_type == TEXT:
        return string_value
    if data_type == TIME:
        return regexp_extract(string_value, _TIME, 0).try_cast(data_type)
    # Digits beyond the type's scale must all be zeros, or the cast would silently lose precision.
    number_pattern = (
        rf"-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType)
        else r"-?[0-9]++"
    )
    return regexp_extract(
        expr(f"literals[{index}]"), rf"\A({number_pattern})\.?0*+\z", 1
    ).try_cast(data_type)
