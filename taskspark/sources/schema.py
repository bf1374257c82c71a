"""Fixed schemas of the two tables and the five logs.

Parquet drops NOT NULL, so declared constraints are checked by the integrity
operators instead; the schema only pins names and types.
"""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("createdAt", T.TimestampNTZType()),
])

TASKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("createdAt", T.TimestampNTZType()),
])

TASK_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("taskId", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("userId", T.LongType()),
])

TASK_CREATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

USER_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("status", T.StringType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("document", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("authorization", T.StringType()),
])

API_CALLS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("authorization", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "users": USERS,
    "tasks": TASKS,
    "task_commands": TASK_COMMANDS,
    "task_creates": TASK_CREATES,
    "user_commands": USER_COMMANDS,
    "login_attempts": LOGIN_ATTEMPTS,
    "requests": REQUESTS,
    "api_calls": API_CALLS,
}

USER_COLUMNS = [f.name for f in USERS.fields]
TASK_COLUMNS = [f.name for f in TASKS.fields]

# Declared sizes: VARCHAR(255) name, email and title, VARCHAR(50) document,
# TEXT description (65,535 bytes).
NAME_MAX = 255
EMAIL_MAX = 255
DOCUMENT_MAX = 50
TITLE_MAX = 255
DESCRIPTION_MAX_BYTES = 65535
