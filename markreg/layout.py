"""The declared layout of a register extract.

Every register field is text.  The column order is that of the extract
file; the load target moves the partition key, the holder country code, to
the end, the way a partitioned table stores it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 register columns, in the order of the extract file.
REGISTER_COLUMNS: tuple[str, ...] = (
    "registration_number",
    "registration_date",
    "application_number",
    "application_date",
    "priority_date",
    "exhibition_priority_date",
    "paris_convention_priority_number",
    "paris_convention_priority_date",
    "paris_convention_priority_country_code",
    "initial_application_number",
    "initial_application_priority_date",
    "initial_registration_number",
    "initial_registration_date",
    "international_registration_number",
    "international_registration_date",
    "international_registration_priority_date",
    "international_registration_entry_date",
    "crimea_recognition_application_number",
    "crimea_recognition_application_date",
    "crimea_ukraine_application_number",
    "crimea_ukraine_application_date",
    "crimea_ukraine_certificate_number",
    "exclusive_rights_transfer_agreement_registration_number",
    "exclusive_rights_transfer_agreement_registration_date",
    "legally_related_applications",
    "legally_related_registrations",
    "expiration_date",
    "right_holder_name",
    "foreign_right_holder_name",
    "right_holder_address",
    "right_holder_country_code",
    "right_holder_ogrn",
    "right_holder_inn",
    "correspondence_address",
    "collective",
    "collective_users",
    "extraction_from_charter_of_the_collective_trademark",
    "color_specification",
    "unprotected_elements",
    "kind_specification",
    "threedimensional",
    "threedimensional_specification",
    "holographic",
    "holographic_specification",
    "sound",
    "sound_specification",
    "olfactory",
    "olfactory_specification",
    "color",
    "color_trademark_specification",
    "light",
    "light_specification",
    "changing",
    "changing_specification",
    "positional",
    "positional_specification",
    "actual",
    "publication",
)

# Partition key of every load: the holder's country code (31st field).
COUNTRY_KEY = "right_holder_country_code"

# Column order of a country-partitioned target: the key moves to the end.
TARGET_COLUMNS: tuple[str, ...] = tuple(c for c in REGISTER_COLUMNS if c != COUNTRY_KEY) + (COUNTRY_KEY,)

# The four columns of the preview report.
PREVIEW_COLUMNS: tuple[str, ...] = (
    "registration_number",
    "registration_date",
    "right_holder_name",
    "right_holder_country_code",
)

# True/false flag columns of the register.
FLAG_COLUMNS: tuple[str, ...] = (
    "collective",
    "threedimensional",
    "holographic",
    "sound",
    "olfactory",
    "color",
    "light",
    "changing",
    "positional",
    "actual",
)

# Text date columns: every register column whose name mentions a date.
DATE_COLUMNS: tuple[str, ...] = tuple(c for c in REGISTER_COLUMNS if "date" in c)

# Bound of every text value in the declared target layout, in characters.
TEXT_BOUND = 1000


def register_schema(columns: tuple[str, ...] = REGISTER_COLUMNS) -> T.StructType:
    """All-text schema of the register, so that no value changes type on read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
