"""JSON records whose fields are not known beforehand, and fitting their values to typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ISO 8601 time in UTC, as replicators write it.
UTC_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def record_fields(record: Column | str) -> Column:
    """Fields of a JSON object by name, as variants; NULL for any other text.

    The text is read as the only element of a list, since a parser that stops after the first value
    would lose what follows it on the line.
    """
    text = F.col(record) if isinstance(record, str) else record
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    # As the argument of a lambda, the parsed text is used twice but parsed once.
    only = F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0)).try_cast("map<string,variant>")))
    return F.get(only, F.lit(0))


def json_name(name: Column) -> Column:
    """A field name as a quoted JSON string."""
    return F.to_json(name.cast("variant"))


def json_object(entries: Column) -> Column:
    """A JSON object from a list of ``struct<name, value>``, values being JSON text already."""
    pairs = F.transform(entries, lambda e: F.concat(json_name(e["name"]), F.lit(":"), e["value"]))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def fits(value: Column, kind: T.DataType) -> Column:
    """Whether a variant can be stored in a column of type ``kind`` as it is, with nothing lost or guessed."""
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        return found == "STRING"
    if isinstance(kind, T.BooleanType):
        return found == "BOOLEAN"
    if isinstance(kind, T.IntegralType):
        return (found == "BIGINT") & value.try_cast(kind).isNotNull()
    if isinstance(kind, T.DecimalType):
        # Text of numbers with an exponent is read as a double, all other text keeps its digits.
        exact = value.try_cast("string").rlike(rf"^-?\d{{1,{max(kind.precision - kind.scale, 1)}}}(\.\d{{1,{max(kind.scale, 1)}}})?$")
        rounded = value.try_cast(kind)
        return F.when(found == "DOUBLE", rounded.cast("double") == value.try_cast("double")) \
            .when((found == "BIGINT") | found.startswith("DECIMAL"), exact & rounded.isNotNull()).otherwise(False)
    if isinstance(kind, T.FractionalType):
        return (found == "BIGINT") | (found == "DOUBLE") | found.startswith("DECIMAL")
    text = value.try_cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return (found == "STRING") & text.rlike(UTC_TIME) & text.try_cast("timestamp").isNotNull()
    if isinstance(kind, T.DateType):
        return (found == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}$") & text.try_cast("date").isNotNull()
    if isinstance(kind, T.ArrayType):
        items = value.try_cast("array<variant>")
        return items.isNotNull() & F.forall(items, lambda x: F.is_variant_null(x) | F.coalesce(fits(x, kind.elementType), F.lit(False)))
    return value.try_cast(kind).isNotNull()


def fitted(value: Column, kind: T.DataType) -> Column:
    """The value as ``kind`` if it fits, else NULL."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        text = value.try_cast("string")
        return F.when((F.schema_of_variant(value) == "STRING") & text.rlike(UTC_TIME), text.try_cast(kind))
    if isinstance(kind, T.DateType):
        return F.when(fits(value, kind), value.try_cast("string").try_cast(kind))
    if isinstance(kind, T.ArrayType):
        return F.when(fits(value, kind), F.transform(value.try_cast("array<variant>"), lambda x: fitted(x, kind.elementType)))
    return F.when(fits(value, kind), value.try_cast(kind))
