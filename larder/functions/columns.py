"""Scalar column functions for parsing, dates, rule text and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layout of till and order date-times in the feeds.
SALE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Shape of one basket line inside ProductDetailsJson.
BASKET_LINE = T.StructType(
    [
        T.StructField("ProductID", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("UnitPrice", T.IntegerType()),
    ]
)


def basket_schema(price_type: T.DataType = T.IntegerType()) -> T.ArrayType:
    """Array-of-lines schema of a basket; the price type is a parameter."""
    return T.ArrayType(
        T.StructType(
            [
                T.StructField("ProductID", T.StringType()),
                T.StructField("Quantity", T.IntegerType()),
                T.StructField("UnitPrice", price_type),
            ]
        )
    )


#: A flat array with its only brackets at the ends, so nothing can follow it.
_FLAT_ARRAY = r"^\s*\[[^\[\]\\]*\]\s*$"
#: A product ID that is neither text nor null.
_OTHER_PRODUCT_ID = r'"ProductID"\s*:\s*(?!null)[^"\s]'
#: Key that is put behind a basket to see that the basket's JSON value ends where its text does.
_AFTER = "after the basket"


def parse_basket(text: Column | str, price_type: T.DataType = T.IntegerType()) -> Column:
    """Parse basket JSON into an array of line structs.

    Field names are case-sensitive; a field of another JSON type is NULL on
    its own; a single object becomes a one-line array; anything malformed,
    truncated, followed by other text or an array of non-objects gives NULL.
    Nearly all texts are flat arrays and need no more than one plain parse.
    """
    c, schema = _col(text), basket_schema(price_type)
    plain = c.rlike(_FLAT_ARRAY) & ~c.rlike(_OTHER_PRODUCT_ID)
    keys = F.json_object_keys(F.concat(F.lit('{"basket":'), c, F.lit(f',"{_AFTER}":0}}')))
    whole = F.when(keys == F.array(F.lit("basket"), F.lit(_AFTER)), c)
    typed = T.ArrayType(T.StructType([
        T.StructField(f.name, T.VariantType() if f.name == "ProductID" else f.dataType) for f in schema.elementType]))
    checked = F.transform(F.from_json(whole, typed), lambda line: F.when(line.isNotNull(), F.struct(
        F.when(F.schema_of_variant(line["ProductID"]) == "STRING", F.try_variant_get(line["ProductID"], "$", "string")).alias("ProductID"),
        line["Quantity"].alias("Quantity"), line["UnitPrice"].alias("UnitPrice"))))
    return F.when(plain, F.from_json(c, schema)).otherwise(checked)


def parse_strict_timestamp_utc(text: Column | str, fmt: str = SALE_TIME_FORMAT) -> Column:
    """Parse text in exactly ``fmt`` as a UTC instant; NULL when it does not fit.

    The zone is appended to the text so the result does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(fmt + "X"))


def parse_strict_date(text: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse text in exactly ``fmt`` as a date; NULL when it does not fit."""
    return F.try_to_date(_col(text), fmt)


def sale_date(text: Column | str) -> Column:
    """Calendar date written in a strict ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    c = _col(text)
    return F.when(parse_strict_timestamp_utc(c).isNotNull(), F.try_to_date(F.substring(c, 1, 10), DATE_FORMAT))


def folder_date_text(path: Column | str, feed: str) -> Column:
    """The ``YYYY-MM-DD`` folder after ``/<feed>/`` in a file path; '' when absent."""
    return F.regexp_extract(_col(path), rf"/{feed}/(\d{{4}}-\d{{2}}-\d{{2}})/", 1)


def folder_date(path: Column | str, feed: str) -> Column:
    """The folder date of a landed file as a date; NULL when absent."""
    return F.try_to_date(F.nullif(folder_date_text(path, feed), F.lit("")), DATE_FORMAT)


def date_category(date_text: Column, fallback_text: Column, placeholders: tuple[str, ...] = ()) -> Column:
    """A business date as text, falling back to the folder date.

    The fallback applies when the date text is NULL or one of the
    ``placeholders`` (for example '' or '-').
    """
    missing = date_text.isNull()
    for p in placeholders:
        missing = missing | (date_text == F.lit(p))
    return F.when(missing, fallback_text).otherwise(date_text)


def join_reasons(*parts: Column) -> Column:
    """Join the non-NULL messages with '; '; NULL when none applies."""
    return F.nullif(F.concat_ws("; ", *parts), F.lit(""))


def reason_if(condition: Column, message: str) -> Column:
    """The message when the condition is true, else NULL (NULL condition does not fire)."""
    return F.when(condition, F.lit(message))


def within_tolerance(a: Column, b: Column, tol: float = 0.01) -> Column:
    """Absolute difference at most ``tol``, computed on doubles."""
    return F.abs(a.cast("double") - b.cast("double")) <= F.lit(tol)


def round_half_up(c: Column, places: int = 2) -> Column:
    """Half-up rounding of a double to ``places`` decimals (Spark's ``round``)."""
    return F.round(c, places)


def delete_flag(c: Column | str, deleted_when: str) -> Column:
    """True only when the lower-cased text equals ``deleted_when``; NULL is False."""
    return F.coalesce(F.lower(_col(c)) == F.lit(deleted_when), F.lit(False))


# The e-mail pattern of the feeds' e-mail column check.  The (?d) flag makes
# '$' accept one trailing line feed but not a carriage return.
EMAIL_PATTERN = r"(?d)^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def is_valid_email(c: Column | str) -> Column:
    """True when the whole text is a well-formed e-mail address; NULL gives False."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


# Characters removed from spreadsheet headers after spaces become '_'.
HEADER_REMOVED_CHARS = r"[;{}()=\n\t]"


# Whitespace stripped from both ends of a header (Unicode-aware, as str.strip).
HEADER_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def clean_header(c: Column | str) -> Column:
    """Strip surrounding whitespace, turn spaces into '_', then drop ; { } ( ) = newline and tab."""
    stripped = F.regexp_replace(_col(c), HEADER_EDGE_SPACE, "")
    return F.regexp_replace(F.replace(stripped, F.lit(" "), F.lit("_")), HEADER_REMOVED_CHARS, "")


def name_key(c: Column | str) -> Column:
    """A name for comparison: lower case, no surrounding white space, inner runs of it as one space."""
    return F.lower(F.btrim(F.regexp_replace(_col(c), r"[ \t\r\n]+", " ")))


def local_time(ts: Column, zone: str = "Europe/London") -> Column:
    """An instant as wall-clock time in ``zone``."""
    return F.from_utc_timestamp(ts, zone)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def double_text(c: Column) -> Column:
    """A double as shortest round-trip text, with '.0' on whole values."""
    return c.cast("string")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
