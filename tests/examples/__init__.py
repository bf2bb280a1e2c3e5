"""Small synthetic datasets, one per module, with hand-computed expected job output.

``TABLES`` holds the input rows. ``EXPECTED`` maps each job to a filter predicate and the output rows it should select.
"""

from datetime import datetime, timedelta

JAN = datetime(2025, 1, 10, 8)
FEB = datetime(2025, 2, 2, 8)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
PASS, FAIL = "Success", "Failure"
