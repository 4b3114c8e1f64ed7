"""Readers and writers with explicit schemas."""

from sendwise.sources.contact_log import (
    CONTACT_LOG_SCHEMA,
    SLOT_COUNT,
    read_contact_log,
    read_contact_log_csv,
    with_file_positions,
    write_contact_log_csv,
)
from sendwise.sources.features import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    read_feature_csv,
    read_features,
    write_feature_csv,
)

__all__ = [
    "CONTACT_LOG_SCHEMA",
    "SLOT_COUNT",
    "read_contact_log",
    "read_contact_log_csv",
    "with_file_positions",
    "write_contact_log_csv",
    "FEATURE_COLUMNS",
    "FEATURE_SCHEMA",
    "read_feature_csv",
    "read_features",
    "write_feature_csv",
]
