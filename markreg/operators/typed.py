"""Typed view of the all-text register for the fields loads key and report on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markreg.functions.columns import all_digits, flag_value, normalized_code, register_date


def typed_register(df: DataFrame) -> DataFrame:
    """registration_number as bigint, two dates, normalised country code, actual as boolean.

    Numbers that are not all digits, or too long for a bigint, give NULL.
    """
    number = F.when(all_digits("registration_number"), F.col("registration_number").try_cast("bigint"))
    return df.select(
        number.alias("registration_number"),
        register_date("registration_date").alias("registration_date"),
        register_date("expiration_date").alias("expiration_date"),
        F.nullif(normalized_code("right_holder_country_code"), F.lit("")).alias("country_code"),
        flag_value("actual").alias("actual"),
        "right_holder_name",
    )


# The typed view, stated in DuckDB SQL.
TYPED_REGISTER_SQL = """
SELECT CASE WHEN regexp_full_match(registration_number, '[0-9]+') THEN try_cast(registration_number AS BIGINT) END
         AS registration_number,
       coalesce(CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(registration_date, '%Y-%m-%d') END,
                CASE WHEN regexp_full_match(registration_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                     THEN try_strptime(registration_date, '%d.%m.%Y') END)::DATE AS registration_date,
       coalesce(CASE WHEN regexp_full_match(expiration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(expiration_date, '%Y-%m-%d') END,
                CASE WHEN regexp_full_match(expiration_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                     THEN try_strptime(expiration_date, '%d.%m.%Y') END)::DATE AS expiration_date,
       nullif(upper(trim(right_holder_country_code, ' ')), '') AS country_code,
       CASE lower(trim(actual, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS actual,
       right_holder_name
FROM trademarks
"""
