"""Column expressions for decoding payloads and reading JSON members exactly.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors.  Messages are parsed into Variant, which keeps each
value's JSON type.  Where Variant forgets how a number was spelled, the member's
literal is checked in the text itself.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parser takes numbers of up to 1000 characters.  Longer runs of digits are cut to this
# many, which is still beyond the range of every declared type.
DIGITS = 330

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WS = "[ \\t\\n\\r]*"


def decode_utf8(value: Column) -> Column:
    """Text of a binary payload, or NULL when the bytes are not well-formed UTF-8.

    Truncated sequences, overlong forms, surrogates and code points above U+10FFFF
    give NULL.  Nothing else changes: a byte-order mark stays as U+FEFF.
    """
    return F.try_validate_utf8(value.cast("string"))


def _short_numbers(text: Column) -> Column:
    """JSON text whose numbers the parser accepts, however long they are."""
    cut = F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|([0-9]{%d})[0-9]++' % DIGITS, "$1$2")
    return F.when(text.rlike("[0-9]{%d}" % (DIGITS + 1)), cut).otherwise(text)


def wrap_for_parse(text: Column) -> Column:
    """Parse ``text`` as the first element of ``[text, hash(text)]``.

    ``try_parse_json`` stops after the first value and ignores what follows, so a
    second element that must equal a hash of the text shows whether the text was
    exactly one value: trailing text, a second value or an unbalanced bracket shows
    up as a missing, wrong or extra element.  See ``document_of``.
    """
    h = F.xxhash64(text)
    return F.try_parse_json(F.concat(F.lit("["), _short_numbers(text), F.lit(","), h.cast("string"), F.lit("]")))


def document_of(wrapped: Column, text: Column) -> Column:
    """The message's JSON value from ``wrap_for_parse``, NULL unless the text was one value."""
    whole = (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def parse_document(text: Column) -> Column:
    """Variant of the one JSON value that ``text`` holds, or NULL when it is not exactly one."""
    return document_of(wrap_for_parse(text), text)


def is_object_text(text: Column) -> Column:
    """For text already known to be one JSON value: true when that value is an object."""
    return text.rlike("^" + JSON_WS + "\\{")


def member_path(name: str) -> str:
    """Variant path of a top-level member, quoted so any name is taken literally."""
    if "'" not in name:
        return "$['" + name + "']"
    if '"' not in name:
        return '$["' + name + '"]'
    raise ValueError(f"member name {name!r} holds both quote characters")


def numbers_as_strings(text: Column) -> Column:
    """Valid JSON text with every number turned into a string that holds its exact spelling.

    Strings and numbers are both closed in U+0001, which JSON text can't hold; around
    strings the two marks then meet and go, around numbers they become quotes.
    """
    marked = F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def floored_decimal(literal: Column) -> Column:
    """A JSON number's text as decimal(38,18), or NULL when it is too large.

    What comes after the 18th decimal is cut towards minus infinity, never rounded up.
    """
    whole, fraction = (F.regexp_extract(literal, r"^-?([0-9]+)(?:\.([0-9]+))?", i) for i in (1, 2))
    written = F.regexp_extract(literal, r"[eE]\+?(-?[0-9]+)$", 1)
    beyond = F.when(written.startswith("-"), -9999).otherwise(9999)
    power = F.when(written == "", 0).otherwise(F.greatest(F.least(F.coalesce(written.try_cast("int"), beyond), F.lit(9999)), F.lit(-9999)))
    digits = F.concat(whole, fraction)
    point = F.length(whole) + power
    kept = F.greatest(point + 18, F.lit(0))
    head = F.concat(F.lit("0"), F.substr(digits, F.lit(1), kept))
    size = F.least(kept, F.length(digits))
    # One digit less than the result leaves room for the step below.
    value = F.concat(head, F.lit("e"), F.when(size > 0, point - size).otherwise(0).cast("string")).try_cast("decimal(37,18)")
    lost = F.substr(digits, kept + 1).rlike("[1-9]")
    step = F.lit(Decimal(1).scaleb(-18)).cast("decimal(18,18)")
    down = F.when(lost, value + step).otherwise(value)
    return F.when(literal.startswith("-"), -down).otherwise(value).cast("decimal(38,18)")


class Member:
    """One top-level member of a parsed JSON object, with its JSON type.

    ``kind`` is the Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID for JSON null, OBJECT<...> or ARRAY<...>; NULL when the member is absent.
    """

    def __init__(self, name: str, value: Column, kind: Column, text: Column, decimal: Column | None = None, literal: Column | None = None):
        self.name = name
        self._literal = literal
        self.text = text
        self.value = value
        self.kind = kind
        self._decimal = decimal

    @classmethod
    def of(cls, doc: Column, text: Column, name: str) -> "Member":
        """Member ``name`` of document ``doc`` (expressions evaluated where used)."""
        value = F.variant_get(doc, member_path(name), "variant")
        return cls(name, value, F.schema_of_variant(value), text)

    @property
    def present(self) -> Column:
        return self.value.isNotNull()

    @property
    def absent(self) -> Column:
        return self.value.isNull()

    @property
    def is_null(self) -> Column:
        return self.kind == "VOID"

    @property
    def is_string(self) -> Column:
        return self.kind == "STRING"

    @property
    def is_boolean(self) -> Column:
        return self.kind == "BOOLEAN"

    @property
    def is_number(self) -> Column:
        return (self.kind == "BIGINT") | (self.kind == "DOUBLE") | self.kind.startswith("DECIMAL")

    def literal(self) -> Column:
        """The number as it is written in the text."""
        if self._literal is not None:
            return self._literal
        return F.try_variant_get(F.try_parse_json(numbers_as_strings(self.text)), member_path(self.name), "string")

    def _written_as_integer(self) -> Column:
        # Variant stores integers beyond 64 bits as DECIMAL(p,0) or DOUBLE, the same types
        # that "1.0" or "1e3" get.  For those kinds only, read the number as it was written.
        return F.coalesce(self.literal().rlike("^-?[0-9]+\\z"), F.lit(False))

    @property
    def is_ambiguous(self) -> Column:
        """A number whose type doesn't tell whether it is written as an integer."""
        return self.kind.rlike("^DECIMAL\\([0-9]+,0\\)$") | (self.kind == "DOUBLE")

    @property
    def is_integer_literal(self) -> Column:
        """A JSON number written without fraction or exponent, of any size."""
        return F.when(self.kind == "BIGINT", True).when(self.is_ambiguous, self._written_as_integer()).otherwise(False)

    @property
    def is_fraction_literal(self) -> Column:
        """A JSON number written with a fraction part or an exponent."""
        return self.is_number & ~self.is_integer_literal

    def as_string(self) -> Column:
        return F.try_variant_get(self.value, "$", "string")

    def as_long(self) -> Column:
        return F.try_variant_get(self.value, "$", "bigint")

    def as_boolean(self) -> Column:
        return F.try_variant_get(self.value, "$", "boolean")

    def as_double(self) -> Column:
        """Nearest double of the number, taken from its exact decimal digits where it has them."""
        return F.when(self.kind == "DOUBLE", F.try_variant_get(self.value, "$", "double")).otherwise(
            self.as_string().try_cast("double")
        )

    def as_decimal(self) -> Column:
        """The number as decimal(38,18), NULL when it does not fit (or is not a number)."""
        if self._decimal is not None:
            return self._decimal
        plain = F.try_variant_get(self.value, "$", "decimal(38,18)")
        # Digits after the 18th are cut towards minus infinity, never rounded up.
        written = self.as_string()
        cut = F.regexp_extract(written, r"^-?[0-9]+\.[0-9]{18}", 0).try_cast("decimal(30,18)")
        below = F.when(written.rlike(r"^-[0-9]+\.[0-9]{18}[0-9]*[1-9]"), F.lit(Decimal(1).scaleb(-18)).cast("decimal(18,18)")).otherwise(F.lit(Decimal(0)).cast("decimal(18,18)"))
        long = self.kind.startswith("DECIMAL") & written.rlike(r"\.[0-9]{19}")
        exact = F.when(self.kind == "DOUBLE", floored_decimal(self.literal())).when(long, (cut - below).cast("decimal(38,18)"))
        return F.when(self.is_number, exact.otherwise(plain))

    def json_text(self) -> Column:
        """The member rendered as JSON (normalised, not as written)."""
        return F.to_json(self.value)
