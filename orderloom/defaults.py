"""Default run timestamps, fixed so that job results are reproducible."""

from datetime import datetime

RUN_TIME = datetime(2025, 1, 1, 6)
# For jobs that need a run earlier than RUN_TIME.
EARLIER_RUN_TIME = datetime(2024, 7, 1, 6)
