"""Partner CSV drops: RFC 4180 parsing of file lines, per-file refusal of
malformed files, an audit of the drop folder and customer matching.

Input is one row per physical line: ``file_path``, ``line_number`` (1-based)
and ``line``.  Line 1 of a file is its header.  Fields are split with one
regular expression per line (JVM-side, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names every partner file's header carries (matched ignoring case).
PARTNER_COLUMNS = ("partner_ref", "customer_email", "amount", "currency", "txn_time", "channel", "memo")

# One RFC 4180 field preceded by its comma: a quoted field with doubled quotes
# inside, or an unquoted field without commas or quotes.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*)'
_AMOUNT = r"^-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?\z"
_TXN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line, unquoted; NULL when the line is not valid RFC 4180
    (for example an unclosed quote or a quote inside an unquoted field)."""
    padded = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(padded, F.lit(_FIELD), 1)
    consumed = F.aggregate(raw, F.lit(0), lambda acc, f: acc + F.length(f) + 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )
    return F.when(consumed == F.length(padded), unquoted)


def parse_partner_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-empty data line of every '.csv' file, with a
    ``malformed`` flag.

    The header (line 1) fixes, per file, which position holds which column.
    A row is malformed when it is not valid CSV, has other than seven fields,
    a non-empty amount that is not a decimal number (comma group separators
    allowed), or a txn_time not of the form 'YYYY-MM-DD HH:MM:SS'.
    """
    csv = lines.filter(F.col("file_path").endswith(".csv"))
    headers = csv.filter(F.col("line_number") == 1).select(
        "file_path",
        F.transform(csv_fields(F.col("line")), lambda f: F.lower(F.trim(f))).alias("header"),
    )
    data = csv.filter((F.col("line_number") > 1) & (F.col("line") != "")).withColumn(
        "fields", csv_fields(F.col("line"))
    )
    joined = data.join(headers, "file_path", "left")

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        return F.when(value != "", value)

    typed = joined.select(
        "file_path", "line_number", "fields", *[pick(name).alias(name) for name in PARTNER_COLUMNS]
    )
    well_formed = (
        F.col("fields").isNotNull()
        & (F.size("fields") == len(PARTNER_COLUMNS))
        & (F.col("amount").isNull() | F.col("amount").rlike(_AMOUNT))
        & F.coalesce(F.col("txn_time").rlike(_TXN_TIME) & F.try_to_timestamp("txn_time").isNotNull(), F.lit(False))
    )
    return typed.select(
        "file_path",
        F.col("line_number").cast("int").alias("line_number"),
        "partner_ref",
        "customer_email",
        F.regexp_replace("amount", ",", "").try_cast("decimal(18,2)").alias("amount"),
        "currency",
        F.try_to_timestamp("txn_time").alias("txn_time"),
        "channel",
        "memo",
        (~F.coalesce(well_formed, F.lit(False))).alias("malformed"),
    )


def file_checks(parsed: DataFrame) -> DataFrame:
    """Per CSV file: data rows, malformed rows and the first bad line."""
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if("malformed").alias("malformed_rows"),
        F.min(F.when(F.col("malformed"), F.col("line_number"))).alias("first_bad_line"),
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Rows of files without any malformed row; a file with one loads nothing."""
    refused = parsed.filter("malformed").select("file_path").distinct()
    return parsed.join(refused, "file_path", "left_anti").drop("malformed")


def refused_files(parsed: DataFrame) -> DataFrame:
    """Files holding a malformed row, with the first bad line."""
    return file_checks(parsed).filter(F.col("malformed_rows") > 0).select("file_path", "malformed_rows", "first_bad_line")


def file_audit(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file of the drop folder: CSV or not, rows, malformed rows,
    first bad line and whether it loads."""
    files = lines.select("file_path").distinct()
    checks = file_checks(parsed)
    is_csv = F.col("file_path").endswith(".csv")
    audited = files.join(checks, "file_path", "left")
    return audited.select(
        "file_path",
        is_csv.alias("is_csv"),
        F.when(is_csv, F.coalesce("data_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("data_rows"),
        F.when(is_csv, F.coalesce("malformed_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("malformed_rows"),
        F.when(is_csv, F.col("first_bad_line")).cast("int").alias("first_bad_line"),
        (is_csv & (F.coalesce("malformed_rows", F.lit(0)) == 0)).alias("loaded"),
    )


def partner_of(path: Column) -> Column:
    """The partner: second '/'-separated segment of the file path."""
    return F.split(path, "/").getItem(1)


def customer_match(loaded: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched and unmatched loaded rows per partner, matching emails trimmed
    and lower-cased; empty or NULL emails never match."""

    def norm(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    emails = (
        customers.select(norm("email").alias("email_key"))
        .filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    rows = loaded.select(partner_of(F.col("file_path")).alias("partner"), norm("customer_email").alias("email_key"))
    joined = rows.join(emails, "email_key", "left")
    return joined.groupBy("partner").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce("matched", F.lit(False))).alias("matched_rows"),
        F.count_if(~F.coalesce("matched", F.lit(False))).alias("unmatched_rows"),
    )
