"""Strict RFC 4180 CSV field parsing.

Spark's CSV reader tolerates stray quotes and loosely formatted numbers. Loads that must quarantine
such lines instead validate each line against a regex built from the declared schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_TEXT_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALUE_PATTERNS = {
    LongType(): r"-?[0-9]{1,18}+",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]",
}


def _field_pattern(field: StructField) -> str:
    if field.dataType == StringType():
        return f"(?:{_TEXT_FIELD_PATTERN})"
    value_pattern = (
        f"(?:{_VALUE_PATTERNS[field.dataType]}){'?' if field.nullable else ''}"
    )
    return f'(?:"{value_pattern}"|{value_pattern})'


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a CSV line into unquoted fields, or return null if it does not match ``schema``."""
    line_pattern = r"\A" + ",".join(map(_field_pattern, schema)) + r"\z"
    unquoted = F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_TEXT_FIELD_PATTERN}),")
        ),
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    fields = F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
    return F.when(line.rlike(line_pattern), fields)


def cast_fields(fields: Column, schema: StructType) -> dict[str, Column]:
    """Cast ``split_fields`` output to typed columns by name. Empty and invalid values are null."""
    return {
        field.name: F.when(fields[index] != "", fields[index]).try_cast(field.dataType)
        for index, field in enumerate(schema)
    }


def is_well_formed(fields: Column, schema: StructType) -> Column:
    """Check that ``split_fields`` parsed the line and that all non-empty timestamps are valid."""
    values = cast_fields(fields, schema)
    well_formed = fields.isNotNull()
    for index, field in enumerate(schema):
        if field.dataType == TimestampNTZType():
            well_formed &= (fields[index] == "") | values[field.name].isNotNull()
    return well_formed
