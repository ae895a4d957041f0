"""Column expressions shared by the jobs; all run inside the JVM."""
from recallflow.functions.ratios import accuracy_rate, delta_days, error_rate, session_accuracy
from recallflow.functions.review import review_interval, review_priority
from recallflow.functions.stamps import find_stamp, format_stamp, stamp_time

__all__ = [
    "accuracy_rate",
    "delta_days",
    "error_rate",
    "find_stamp",
    "format_stamp",
    "review_interval",
    "review_priority",
    "session_accuracy",
    "stamp_time",
]
