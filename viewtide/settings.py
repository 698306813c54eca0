"""Study defaults and video API limits."""

from datetime import UTC, datetime

# Valid video topics, and the stable topic used as the control group.
TOPICS = ("GEOMATIQUE", "IA", "DATA")
CONTROL_TOPIC = "GEOMATIQUE"

# The study covers videos published since STUDY_START and compares those before and after CUTOFF.
STUDY_START = datetime(2015, 1, 1, tzinfo=UTC)
CUTOFF = datetime(2022, 11, 30, tzinfo=UTC)

# Default discovery searches, as (keywords, topic assigned to matching videos) pairs.
SEARCH_TERMS = (
    ("SIG système information géographique", "GEOMATIQUE"),
    ("GIS geographic information system", "GEOMATIQUE"),
    ("géomatique", "GEOMATIQUE"),
    ("intelligence artificielle", "IA"),
    ("artificial intelligence", "IA"),
    ("machine learning", "IA"),
    ("data engineering", "DATA"),
    ("data science", "DATA"),
)

# Maximum number of hits per discovery search, and of IDs per details request.
HITS_PER_SEARCH = 100
IDS_PER_REQUEST = 50

# Quota units charged per API call.
SEARCH_CALL_UNITS = 100
DETAIL_CALL_UNITS = 1

# Minimum number of data points a series needs to show a trend.
MIN_TREND_POINTS = 2
