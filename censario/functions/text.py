"""Parse numbers, labels and CSV records in the statistics service's formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from censario.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_LOCALIZED_NUMBER_PATTERN = r"\A-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})++)(,[0-9]+)?\z"

# One CSV field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
# The common case: a field with no embedded commas or quotes.
_SIMPLE_CSV_FIELD_PATTERN = r'(?:"[^",]*+"|[^",]*+),'


def parse_integer(text: ColumnOrName, sql_type: str) -> Column:
    """Parse digits with an optional minus sign as ``sql_type``; null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number such as ``12`` or ``-12.5``; null on invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_localized_number(text: ColumnOrName) -> Column:
    """Parse a number with dot grouping and a decimal comma (``12.408``, ``7,5``); null on invalid input."""
    text = as_column(text)
    normalized = F.translate(text, ",.", ".")
    return F.when(text.rlike(_LOCALIZED_NUMBER_PATTERN), normalized.try_cast("double"))


def normalize_label(label: ColumnOrName) -> Column:
    """Lowercase a label, strip its accents, and collapse and trim its spaces."""
    normalized = F.translate(
        label,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZáéíóúüñÁÉÍÓÚÜÑ\N{NO-BREAK SPACE}",
        "abcdefghijklmnopqrstuvwxyzaeiouunaeiouun ",
    )
    return F.trim(F.regexp_replace(normalized, " +", " "))


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of field values; null if a quoted field is unterminated.

    ``from_csv`` needs a schema up front and tolerates malformed quoting. Here the column order
    varies by file, and truncated records must be detected.
    """
    terminated = F.concat(record, F.lit(","))

    def all_fields_match(field_pattern: str) -> Column:
        return terminated.rlike(rf"\A(?:{field_pattern})++\z")

    split_fields = F.split(F.replace(record, F.lit('"')), ",")
    regex_fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(_CSV_FIELD_PATTERN)), _unquote
    )
    return F.when(all_fields_match(_SIMPLE_CSV_FIELD_PATTERN), split_fields).when(
        all_fields_match(_CSV_FIELD_PATTERN), regex_fields
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
