"""Column names and schemas shared by every job.

The action log is the one fact table: one row is one action, on at most one
ingredient, over one interval of one video. A recipe is all rows that share a
video id. Times are whole milliseconds into the video, kept as plain longs.
"""

VIDEO_ID = "video_id"
START_TIME = "start_time"
END_TIME = "end_time"
ACTION = "action"
INGREDIENT = "ingredient"

# The five columns of the action table, in export-file field order.
ACTION_COLUMNS = (VIDEO_ID, START_TIME, END_TIME, ACTION, INGREDIENT)

ACTION_SCHEMA = (
    "video_id STRING, start_time BIGINT, end_time BIGINT, action STRING, ingredient STRING"
)

# An export file as delivered: five comma-separated text fields, no header.
EXPORT_FIELDS_SCHEMA = (
    "video_id STRING, start_text STRING, end_text STRING, action STRING, ingredient STRING"
)

# Raw export lines with their source: the shape of a landed file split into lines.
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

# Parsed lines keep their source file and line number next to the action columns.
PARSED_LINE_COLUMNS = ("file_name", "line_no") + ACTION_COLUMNS

STOP_WORD_SCHEMA = "ingredient STRING"

# The action verb whose ingredients the rankings count.
ADD_VERB = "add"
