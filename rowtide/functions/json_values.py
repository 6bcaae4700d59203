"""JSON values with their kind intact, using only built-in expressions.

``from_json`` never fails on a member that it reads as text, but it then gives ``12`` for both the
number 12 and the string "12". To keep them apart, :func:`marked` puts a space after every double
quote before parsing. After a closing quote that is plain white space; after an opening quote it
makes the string start with a space, which no other JSON value does. A *marked value* is thus the
text of one JSON value whose first character tells its kind. Objects and arrays stay marked
inside, so they can be taken apart in the same way, and :func:`as_text` takes the spaces out again.

The parser would also pass a fraction through a double. So :func:`marked` puts it in quotes, with no
space, and it arrives with the digits that were sent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

# The field in which `parse_object` returns a document that does not fit the schema.
CORRUPT_RECORD_COL = "_unparsed"

_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
    "allowSingleQuotes": "false",
    # By default, one oversized member would make the whole document unreadable.
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_FLOAT_PRECHECK_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
# From the end of the last match, over strings, integers and all else, to the next fraction.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)
_QUOTED_FLOAT_PATTERN = r'"(-?\d[\d.eE+-]*+)"'


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def mark_strings(text: Column) -> Column:
    """The JSON document ``text`` with every string and member name starting with a space."""
    # A quote written as a Unicode escape has to get its space too.
    plain_quotes = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+\\)u0022", '$1"')
    spelled_out = F.when(text.contains(r"\u0022"), plain_quotes).otherwise(text)
    spaced = F.replace(spelled_out, F.lit('"'), F.lit('" '))
    quoted_fractions = F.regexp_replace(spaced, _NEXT_FLOAT_PATTERN, '$1"$2"')
    return F.when(text.rlike(_FLOAT_PRECHECK_PATTERN), quoted_fractions).otherwise(
        spaced
    )


def as_text(value: Column) -> Column:
    """A marked string as it was sent, and any other marked value as compact JSON."""
    bare_fractions = F.regexp_replace(value, _QUOTED_FLOAT_PATTERN, "$1")
    unmarked = F.when(value.startswith(" "), F.substr(value, F.lit(2))).otherwise(
        bare_fractions
    )
    return F.replace(unmarked, F.lit('" '), F.lit('"'))


def may_be_respelled(text: Column) -> Column:
    """Whether a member that was read as text, without marking, may have been or held a fraction."""
    return text.rlike(r'^(?:[\[{"]|-?\d++\.\d)').eqNullSafe(True)


def coerce_to_integer(value: Column, data_type: DataType) -> Column:
    """A marked string of digits, or a number with a whole value, if it fits ``data_type``.

    The decimal point is moved within the digits as they were sent, so nothing is ever rounded.
    """
    pattern = r"^(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"
    sign, whole, fraction, exponent = (
        F.regexp_extract(value, pattern, i) for i in range(1, 5)
    )
    digits = F.rtrim(F.concat(whole, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    zeros = shift + F.length(whole) - F.length(digits)
    return (
        F.when(value.rlike(r"^ -?\d+\z"), F.ltrim(value))
        .when(whole == "", None)
        .when(digits == "", "0")
        .when(
            zeros.between(0, 19),
            F.concat(sign, digits, F.repeat(F.lit("0"), zeros.cast("int"))),
        )
        .try_cast(data_type)
    )


def as_integer(value: Column, data_type: DataType | str = "bigint") -> Column:
    """A marked integer literal that fits ``data_type``, else null."""
    return F.when(~value.startswith(" "), value.try_cast(data_type))


def kind(value: Column) -> Column:
    """What a marked value is, with integers told apart by size; null for JSON null."""
    fits_int = value.try_cast("bigint").between(-(2**31), 2**31 - 1)
    integer_size = (
        F.when(fits_int, "int").when(~fits_int, "long").otherwise("big_integer")
    )
    return (
        F.when(value.startswith(" "), "string")
        .when(value.rlike(r"^-?\d+\z"), integer_size)
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "fraction")
    )


def parse_object(document: Column, schema: StructType) -> Column:
    """The fields of ``schema`` in ``document``. They count only where :func:`is_whole` holds."""
    with_rest = StructType([*schema, StructField(CORRUPT_RECORD_COL, StringType())])
    return F.from_json(document, with_rest, _PARSER_OPTIONS)


def is_fully_parsed(parsed: Column) -> Column:
    """Whether the parser found a well-formed object and every member suited its field."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COL].isNull()


def parse_named_members(document: Column, names: Sequence[str]) -> Column:
    """Parse a marked object, so that :func:`member` can pick any of ``names`` from it.

    Names match exactly, and of a repeated name the last value counts.
    """
    fields = [StructField(_mark_name(name), StringType()) for name in names]
    return parse_object(document, StructType(fields))


def get_member(parsed: Column, name: str) -> Column:
    """One marked value out of :func:`named_members`."""
    return parsed[_mark_name(name)]


def parse_all_members(document: Column) -> Column:
    """The members of a marked object as marked ``key`` and ``value``; null if it is no object.

    Of a repeated name only the last member is kept.
    """

    def last_of_each(parsed: Column) -> Column:
        names = F.map_keys(parsed)
        entries = F.map_entries(parsed)
        last = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(names), entry["key"])
            == F.size(names) - i,
        )
        return F.when(F.size(F.array_distinct(names)) < F.size(names), last).otherwise(
            entries
        )

    return let(
        F.from_json(document, "map<string,string>", _PARSER_OPTIONS), last_of_each
    )


def elements(document: Column) -> Column:
    """The marked elements of a marked array; null for any other value."""
    return F.when(
        document.startswith("["),
        F.from_json(document, "array<string>", _PARSER_OPTIONS),
    )


def _mark_name(name: str) -> str:
    return " " + name.replace('"', '" ')
