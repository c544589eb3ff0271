"""Strict parser for the CSV export of a ratings file.

Spark's CSV reader is too permissive: it accepts ``1e+05`` as a number and cannot distinguish an unquoted
``NA`` (null) from a movie titled "NA". Lines are validated against a single anchored regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.validity import is_valid

# Field names and types in record order, followed by the regex for each type.
FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}
_FIELD_PATTERNS = {
    "bigint": r"(?:NA|-?[0-9]{1,18})",
    "double": r"(?:NA|-?[0-9]++(?:\.[0-9]++)?)",
    # Possessive quantifiers prevent backtracking, so long strings cannot overflow the stack.
    "string": r'(?:NA|"[^"]*+(?:""[^"]*+)*+")',
}
_RECORD_PATTERN = (
    r"\A(" + ",".join(_FIELD_PATTERNS[dtype] for dtype in FIELDS.values()) + r")\r?\z"
)
_HEADER_PREFIX = '"user_id"'


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into six typed columns and add the validation status as ``verdict``.

    The status is ``blank``, ``header``, ``malformed``, ``invalid`` (well formed, but fails rating
    validation) or ``valid``. The parsed columns are null unless the line is well formed.
    """
    text = F.col("line_text")
    record = F.nullif(F.regexp_extract(text, _RECORD_PATTERN, 1), F.lit(""))
    # Only the last two fields can contain commas, so split into four numeric fields and the remainder.
    *numeric_fields, remainder = (F.col("_pieces")[i] for i in range(5))
    title = F.regexp_extract(remainder, _FIELD_PATTERNS["string"], 0)
    raw_fields = [*numeric_fields, title, F.substr(remainder, F.length(title) + 2)]
    parsed_cols = {
        name: _parse_field(field, FIELDS[name])
        for name, field in zip(FIELDS, raw_fields, strict=True)
    }
    status = (
        F.when(text.isNull() | text.isin("", "\r"), "blank")
        .when(text.startswith(_HEADER_PREFIX), "header")
        .when(F.isnull("_pieces"), "malformed")
        .when(is_valid(), "valid")
        .otherwise("invalid")
    )
    parsed_df = lines.withColumn("_pieces", F.split(record, ",", 5)).withColumns(
        parsed_cols
    )
    return parsed_df.withColumn("verdict", status).drop("_pieces")


def _parse_field(field: Column, dtype: str) -> Column:
    raw_value = F.nullif(field, F.lit("NA"))
    if dtype != "string":
        return raw_value.cast(dtype)
    unquoted = F.substring(raw_value, 2, F.length(raw_value) - 2)
    return F.replace(unquoted, F.lit('""'), F.lit('"'))
