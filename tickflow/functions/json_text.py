"""Strict JSON parsing. Unquoted NaN and Infinity are allowed because producers emit them.

On its own ``from_json`` is lenient. It ignores content after the first value, treats some syntax
errors as field type mismatches, and returns the same all-null row for malformed JSON as for ``{}``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Parsed as strings, the JSON values "1" and 1 are identical. Prefixing every string, including
# keys, with a tag before parsing distinguishes them.
_STRING_TAG = "s"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'

# Maps the first character of a tagged value to its JSON type. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Matches after a key: a string's unescaped prefix, or a positive number reducible to its first digit.
_MEMBER_VALUE_PATTERN = (
    r'(": ?)(?<=\w": ?)(?:(")[^"\\\x00-\x1f]++|([1-9])\d*+(?:\.\d++)?(?=[,}]))'
)


def with_parsed_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct ``output_col``, which is null unless it is one JSON object.

    Nearly all payloads match ``schema`` and end at their first closing brace, which proves they
    are valid. Only the rest are parsed again, by ``is_object``. Text that does not end in a brace
    is skipped, which avoids a parser exception for each such malformed row.
    """
    candidate = F.when(text.endswith("}") | text.rlike(r"\}\s+\z"), text)
    parse_schema = StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, "string")
    parse_expr = F.from_json(
        candidate,
        parse_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    parsed = F.col(output_col)
    passes_fast_check = parsed[_CORRUPT_RECORD_COLUMN].isNull() & ~_drop_last_byte(
        text
    ).contains("}")
    is_valid = parsed.isNotNull() & (passes_fast_check | is_object(text))
    output_struct = F.struct(*[parsed[field].alias(field) for field in schema.names])
    return df.withColumn(output_col, parse_expr).withColumn(
        output_col, F.when(is_valid, output_struct)
    )


def add_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Prevent Catalyst from inlining these columns' parse expressions into each filter on them.

    The columns pass through a single-row generator, which blocks predicate pushdown on them.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols))))


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object."""
    wrapper = _parse_wrapped(text, StructType())
    return wrapper.eqNullSafe(_parse_wrapped(F.lit("{}"), StructType()))


def is_unquoted_number(text: Column, key: str) -> Column:
    """Check whether the top-level ``key`` of a JSON object holds an unquoted number."""
    tagged_key = _STRING_TAG + key
    return F.from_json(_tag_strings(text), StructType().add(tagged_key, "double"))[
        tagged_key
    ].isNotNull()


def truncate_values(text: Column) -> Column:
    """Truncate simple string and number values in ``text``, preserving keys, types and validity.

    Most of a feed reduces to a few distinct results, so grouping by them avoids most parsing.
    """
    return F.regexp_replace(text, _MEMBER_VALUE_PATTERN, "$1$2$3")


def explode_fields(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per top-level key of a JSON object, with ``field_name`` and ``json_type``.

    For duplicate keys, the last occurrence is used.
    """
    parsed_df = _with_tagged_members(
        df, "_members", text, MapType(StringType(), StringType())
    )
    keys = F.map_keys("_members")
    last_position = F.size(keys) - F.array_position(F.reverse(keys), F.col("_key"))
    return (
        add_pushdown_barrier(parsed_df, "_members")
        .select("*", F.posexplode("_members").alias("_position", "_key", "_value"))
        .where(F.col("_position") == last_position)
        .select(
            *df.columns,
            F.substr("_key", F.lit(len(_STRING_TAG) + 1)).alias("field_name"),
            _json_type(F.col("_value")).alias("json_type"),
        )
    )


def explode_objects(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Return one row per top-level object in a JSON array, with its JSON text in ``output_col``."""
    parsed_df = _with_tagged_members(
        df.where(text.contains("[")), output_col, text, ArrayType(StringType())
    )
    elements_df = add_pushdown_barrier(parsed_df, output_col).withColumn(
        output_col, F.explode(output_col)
    )
    return elements_df.where(F.col(output_col).startswith("{")).withColumn(
        output_col, _untag_strings(F.col(output_col))
    )


def _drop_last_byte(text: Column) -> Column:
    return F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast("string")


def _parse_wrapped(text: Column, schema: DataType) -> Column:
    """Parse ``text`` in a wrapper object. Only a single JSON value yields ``closed`` and one value."""
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("closed", "boolean")
    )
    wrapped_text = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    return F.from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS)


def _with_tagged_members(
    df: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Add ``output_col`` with the members of a single JSON object or array as tagged strings."""
    wrapper = F.col(output_col)
    value = F.when(
        wrapper["closed"] & (F.size(wrapper["values"]) == 1),
        F.get(wrapper["values"], 0),
    )
    return df.withColumn(
        output_col, _parse_wrapped(_tag_strings(text), schema)
    ).withColumn(output_col, value)


def _json_type(tagged_value: Column) -> Column:
    json_type = F.when(tagged_value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(tagged_value.startswith(first_char), type_name)
    return json_type.otherwise("number")


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, f'"({_STRING_TAIL_PATTERN}?)', f'"{_STRING_TAG}$1')


def _untag_strings(text: Column) -> Column:
    """Remove the string tags and the quotes that Spark adds to an unquoted NaN or Infinity."""
    return F.regexp_replace(
        text, f'("){_STRING_TAG}({_STRING_TAIL_PATTERN})|"([^"]*)"', "$1$2$3"
    )
