"""Schemas, names and rule lists shared by the operators.

One StructType per entity.  The Silver event schemas are the permissive typed
views of the two topics: every field is nullable, integers are 32-bit and the two
free-form JSON members are string maps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic names and the event type each topic carries.
SUBMISSIONS_TOPIC = "assessment.submissions"
RESPONSES_TOPIC = "assessment.responses"
DEADLETTER_TOPIC = "assessment.deadletter"
SUBMITTED_EVENT = "assessment_submitted"
RESPONSE_EVENT = "response_recorded"

# The six question types, exact and case-sensitive.
QUESTION_TYPES = ("text", "number", "single_select", "multi_select", "boolean", "rating")

# Column length limits of the operational tables, in characters.
TEMPLATE_ID_LEN = 26
NAME_LEN = 255
STATUS_LEN = 32
SECTION_KEY_LEN = 120
QUESTION_KEY_LEN = 120
QUESTION_TYPE_LEN = 50
RESPONDENT_ID_LEN = 120
CHANNEL_LEN = 50

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Defaults that the request documents fill in.
DEFAULT_CHANNEL = "virtual"
DEFAULT_TEMPLATE_STATUS = "published"
DEFAULT_TEMPLATE_VERSION = 1
SUBMISSION_STATUS = "submitted"

# Layout of a Kafka source record, which the topic tables share.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

BRONZE = StructType([
    StructField("message_key", StringType()),
    StructField("raw_payload", StringType()),
    StructField("ingested_at", TimestampType()),
])

SILVER_SUBMISSION = StructType([
    StructField("event_type", StringType()),
    StructField("event_time", StringType()),
    StructField("submission_id", StringType()),
    StructField("template_id", StringType()),
    StructField("respondent_id", StringType()),
    StructField("channel", StringType()),
    StructField("answer_count", IntegerType()),
    StructField("metadata", MapType(StringType(), StringType())),
])

SILVER_RESPONSE = StructType([
    StructField("event_type", StringType()),
    StructField("event_time", StringType()),
    StructField("submission_id", StringType()),
    StructField("template_id", StringType()),
    StructField("respondent_id", StringType()),
    StructField("question_key", StringType()),
    StructField("answer_text", StringType()),
    StructField("answer_numeric", IntegerType()),
    StructField("answer_json", MapType(StringType(), StringType())),
])

REQUEST = StructType([
    StructField("request_id", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

ASSESSMENT_TEMPLATES = StructType([
    StructField("template_id", StringType(), False),
    StructField("name", StringType(), False),
    StructField("version", IntegerType(), False),
    StructField("status", StringType(), False),
    StructField("definition_json", StringType(), False),
    StructField("created_at", TimestampType(), False),
])

QUESTIONS = StructType([
    StructField("question_id", StringType(), False),
    StructField("template_id", StringType(), False),
    StructField("section_key", StringType(), False),
    StructField("question_key", StringType(), False),
    StructField("prompt", StringType(), False),
    StructField("question_type", StringType(), False),
    StructField("required", BooleanType(), False),
    StructField("options_json", StringType()),
    StructField("ordinal", IntegerType(), False),
])

SUBMISSIONS = StructType([
    StructField("submission_id", StringType(), False),
    StructField("template_id", StringType(), False),
    StructField("respondent_id", StringType(), False),
    StructField("status", StringType(), False),
    StructField("submitted_at", TimestampType(), False),
    StructField("channel", StringType(), False),
    StructField("metadata_json", StringType()),
])

RESPONSES = StructType([
    StructField("response_id", StringType(), False),
    StructField("submission_id", StringType(), False),
    StructField("question_key", StringType(), False),
    StructField("answer_text", StringType()),
    StructField("answer_numeric", IntegerType()),
    StructField("answer_json", StringType()),
    StructField("updated_at", TimestampType(), False),
])

CORE_TABLES = {
    "assessment_templates": ASSESSMENT_TEMPLATES,
    "questions": QUESTIONS,
    "submissions": SUBMISSIONS,
    "responses": RESPONSES,
}

ENCODED_ANSWER = StructType([
    StructField("question_key", StringType()),
    StructField("answer_text", StringType()),
    StructField("answer_numeric", DoubleType()),
    StructField("answer_json", StringType()),
])

DRAFT_ANSWERS = ArrayType(ENCODED_ANSWER)
