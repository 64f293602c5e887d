"""Audit the messages and fields published by the streaming application."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from fareline.functions.json_fields import Field, parse_payloads
from fareline.schema import CATEGORICAL_COLUMNS, JSON_ROW_NUMBER, NUMERIC_COLUMNS
from fareline.sources.messages import (
    ENCODED_SECTION,
    METRIC_FIELD,
    RAW_SECTION,
    RESULT_FIELDS,
)
from fareline.sources.topics import ENCODED_TOPIC, METRIC_TOPIC, RESULT_TOPIC

# The fields that the consumers of each topic expect.
EXPECTED_FIELDS = {
    ENCODED_TOPIC: [
        Field(
            (section, name),
            (
                "text"
                if section == RAW_SECTION and name in CATEGORICAL_COLUMNS
                else "number"
            ),
        )
        for section in (RAW_SECTION, ENCODED_SECTION)
        for name in (JSON_ROW_NUMBER, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
    ],
    RESULT_TOPIC: [*RESULT_FIELDS.values(), Field(("metric_rmse",), "number")],
    METRIC_TOPIC: [METRIC_FIELD],
}


def audit_topics(messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Return the message count, non-null count and numeric sum per topic and expected field.

    Each topic's messages are parsed once and aggregated to a single row.
    """
    audits = (
        _audit_topic(topic, df, EXPECTED_FIELDS[topic])
        for topic, df in messages_by_topic.items()
    )
    return reduce(DataFrame.union, audits)


def _audit_topic(topic: str, messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    columns = {f"value{i}": field for i, field in enumerate(fields)}
    field_summaries = []
    for name, field in columns.items():
        value = when(col("is_object"), col(name))
        total = F.sum(value) if field.kind == "number" else lit(None).cast("double")
        summary = {
            "topic": lit(topic),
            "field": lit(".".join(field.path)),
            "n_messages": count("*"),
            "n_values": count(value),
            "total": total,
        }
        field_summaries.append(
            struct(*(column.alias(key) for key, column in summary.items()))
        )
    summary_df = parse_payloads(messages, columns).agg(
        array(*field_summaries).alias("accounts")
    )
    return summary_df.select(inline("accounts"))
