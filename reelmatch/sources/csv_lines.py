"""Catalog CSV exports held as a table of physical lines.

Each file's lines, in line order, form one CSV file with the header
``movieId,title,genres``, a comma separator and double-quote quoting (a
doubled quote inside quotes is one quote).  Every physical line is one
record.  Lines are checked with anchored regular expressions, entirely on
the JVM, and the well-formed ones are parsed with Spark's CSV parser
(``from_csv``) under a fixed schema.  Malformed lines go to a quarantine
output with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "movieId,title,genres"

# Field values that mean "missing" in a catalog export, after unquoting
# (the default missing-value markers of common CSV readers, and the empty string).
MISSING_MARKERS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", "",
]

CSV_SCHEMA = "movieId STRING, title STRING, genres STRING"

# Possessive quantifiers: a backtracking group would recurse once per
# character and overflow the stack on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^",]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
# Any number of fields, each either fully quoted or free of quotes.
_WELL_QUOTED = f"^{_FIELD}(?:,{_FIELD})*+$"
_ID = r"^-?[0-9]+$"


def line_text(line: Column, line_no: Column) -> Column:
    """The record text: without a trailing carriage return, and without a
    byte-order mark at the start of line 0."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 0, F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``kind`` ('blank', 'header', 'row' or 'bad') and ``reason``.

    reason is 'bad_quote' (an unterminated quote, or a quote in a field that
    does not start with one), else 'field_count' (not exactly three fields),
    else 'bad_id' (movieId is not an optional minus sign and digits).
    """
    text = line_text(F.col("line"), F.col("line_no"))
    with_text = lines.withColumn("text", text)
    n_fields = F.size(F.split(F.regexp_replace("text", _QUOTED, ""), ",", -1))
    first = _unquote(F.regexp_extract("text", f"^({_FIELD})", 1))
    reason = (
        F.when(~F.col("text").rlike(_WELL_QUOTED), F.lit("bad_quote"))
        .when(n_fields != 3, F.lit("field_count"))
        .when(~first.rlike(_ID), F.lit("bad_id"))
    )
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("text") == HEADER, F.lit("header"))
        .when(F.col("reason").isNull(), F.lit("row"))
        .otherwise(F.lit("bad"))
    )
    return with_text.withColumn("reason", reason).withColumn("kind", kind)


def _missing_to_null(col: Column) -> Column:
    return F.when(col.isin(MISSING_MARKERS), F.lit(None).cast("string")).otherwise(col)


def csv_rows(lines: DataFrame) -> DataFrame:
    """Well-formed records: file_name, line_no, movie_id, title, genres."""
    good = classify_lines(lines).where(F.col("kind") == "row")
    parsed = good.withColumn("r", F.from_csv(F.col("text"), CSV_SCHEMA, {"escape": '"'}))
    return parsed.select(
        "file_name", "line_no",
        F.col("r.movieId").try_cast("bigint").alias("movie_id"),
        _missing_to_null(F.col("r.title")).alias("title"),
        _missing_to_null(F.col("r.genres")).alias("genres"),
    )


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines: file_name, line_no, line (as stored), reason."""
    bad = classify_lines(lines).where(F.col("kind") == "bad")
    return bad.select("file_name", "line_no", "line", "reason")
