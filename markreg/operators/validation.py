"""Validation of extract records, headers and change rows before a load.

Each check marks rows with the first rule they fail; callers split the
marked rows into those that go on and those that go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import all_digits, normalized_code, register_date
from markreg.layout import REGISTER_COLUMNS
from markreg.operators.joins import small_side
from markreg.sources.csv_records import csv_records

EXPECTED_FIELDS = len(REGISTER_COLUMNS)
BOM = "\ufeff"


def record_problem(records: DataFrame) -> DataFrame:
    """CSV records with `reason`: 'fields' (not 58 fields), 'number' (first field not digits) or NULL."""
    first = F.get(F.col("fields"), 0)
    reason = (
        F.when(F.col("n_fields") != EXPECTED_FIELDS, F.lit("fields"))
        .when(first.isNull() | ~all_digits(first), F.lit("number"))
    )
    return records.withColumn("reason", reason)


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Bad records of extract files: file_name, line_no of their first line, n_fields, reason."""
    return (
        record_problem(csv_records(lines))
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "reason")
    )


def repair_shifted(records: DataFrame, country_codes: DataFrame) -> DataFrame:
    """CSV records with too many fields, put right as if the holder name had lost its quotes.

    The surplus fields are joined to the holder name with commas, and
    `fields` becomes the 58 values that result.  `repaired` says whether
    they fit: the country code is missing, a null mark or a known code, and
    the publication is missing or a link.
    """
    name_at, surplus = REGISTER_COLUMNS.index("right_holder_name"), F.col("n_fields") - EXPECTED_FIELDS
    name = F.array_join(F.slice("fields", name_at + 1, surplus + 1), ",", "")
    fields = F.concat(
        F.slice("fields", 1, name_at),
        F.array(F.nullif(name, F.lit(""))),
        F.slice("fields", surplus + (name_at + 2), EXPECTED_FIELDS - name_at - 1),
    )
    shifted = records.filter(F.col("n_fields") > EXPECTED_FIELDS).withColumn("fields", fields)
    code = F.get("fields", F.lit(REGISTER_COLUMNS.index("right_holder_country_code")))
    link = F.get("fields", F.lit(REGISTER_COLUMNS.index("publication")))
    codes = small_side(country_codes.select(F.col("code").alias("_valid_code")).distinct())
    fits = (code.isNull() | (code == "\\N") | F.col("_valid_code").isNotNull()) & (link.isNull() | link.startswith("http"))
    joined = shifted.join(codes, normalized_code(code) == F.col("_valid_code"), "left")
    return joined.withColumn("repaired", F.coalesce(fits, F.lit(False))).drop("_valid_code")


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: number of header names, leading byte-order mark, first name that differs.

    first_mismatch is the 1-based position of the first name not equal to
    the register name there (a leading byte-order mark counts as part of
    the name), n_names + 1 when all compared names match but there are not
    58, and NULL for exactly the 58 names.
    """
    header = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.split(F.regexp_replace("line", "\r\\z", ""), ",", -1).alias("names"), "line"
    )
    expected = F.array(*[F.lit(c) for c in REGISTER_COLUMNS])
    n = F.size("names")
    compared = F.least(n, F.lit(EXPECTED_FIELDS))
    mismatches = F.filter(
        F.sequence(F.lit(1), compared),
        lambda i: F.get(F.col("names"), i - 1) != F.get(expected, i - 1),
    )
    first = F.array_min(mismatches)
    result = F.when(first.isNotNull(), first).when(n != EXPECTED_FIELDS, n + 1)
    return header.select(
        "file_name",
        n.cast("int").alias("n_names"),
        F.col("line").startswith(BOM).alias("has_bom"),
        result.cast("int").alias("first_mismatch"),
    )


def delta_problem(deltas: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Change rows with `reason`: 'number', 'date', 'country' (first rule failed) or NULL.

    The country list is broadcast once a bounded count shows it is small.
    """
    codes = small_side(country_codes.select(F.col("code").alias("_valid_code")))
    code = normalized_code("right_holder_country_code")
    with_code = deltas.join(codes, code == F.col("_valid_code"), "left")
    reason = (
        F.when(~F.coalesce(all_digits("registration_number"), F.lit(False)), F.lit("number"))
        .when(F.col("registration_date").isNotNull() & register_date("registration_date").isNull(), F.lit("date"))
        .when(code.isNotNull() & (code != "") & F.col("_valid_code").isNull(), F.lit("country"))
    )
    return with_code.withColumn("reason", reason).drop("_valid_code")


# Header names, byte-order mark and first differing name of every file.
def header_check_sql() -> str:
    names = ", ".join(f"'{c}'" for c in REGISTER_COLUMNS)
    return f"""
WITH h AS (
  SELECT file_name, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS names
  FROM trademark_lines WHERE line_no = 1),
e AS (SELECT [{names}] AS expected)
SELECT file_name, len(names)::INTEGER AS n_names, starts_with(line, chr(65279)) AS has_bom,
       CAST(coalesce(
         (SELECT min(i) FROM range(1, least(len(names), 58) + 1) t(i) WHERE names[i] <> expected[i]),
         CASE WHEN len(names) <> 58 THEN len(names) + 1 END) AS INTEGER) AS first_mismatch
FROM h, e
"""


# Distinct failing change rows with their first failed rule.
FAILED_DELTAS_SQL = r"""
SELECT registration_number, extract_file, extracted_at, reason FROM (
  SELECT DISTINCT d.*,
    CASE WHEN NOT regexp_full_match(registration_number, '[0-9]+') THEN 'number'
         WHEN registration_date IS NOT NULL
              AND coalesce(CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                THEN try_strptime(registration_date, '%Y-%m-%d') END,
                           CASE WHEN regexp_full_match(registration_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                                THEN try_strptime(registration_date, '%d.%m.%Y') END) IS NULL THEN 'date'
         WHEN upper(trim(right_holder_country_code, ' ')) <> ''
              AND upper(trim(right_holder_country_code, ' ')) NOT IN (SELECT code FROM country_codes) THEN 'country'
    END AS reason
  FROM trademark_deltas d)
WHERE reason IS NOT NULL
"""
