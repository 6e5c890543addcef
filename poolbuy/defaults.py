"""Default job parameters, which callers can override.

Jobs never read the system clock, so reruns are deterministic.
"""

from datetime import datetime

# Timestamp of the table export. Determines what is open, expired or overdue.
AS_OF = datetime(2024, 1, 15)

# The organizer whose group buys appear in the single-organizer views.
ORGANIZER_ID = 1

# How long a buyer has to pay after placing an order.
PAYMENT_TERM_HOURS = 48

# Models are trained on data before these dates and evaluated on later data.
PREDICTION_CUTOFF = datetime(2023, 11, 1)
RECOMMENDATION_CUTOFF = datetime(2023, 10, 1)

# The end of the period that the change log covers.
PERIOD_END = datetime(2024, 1, 29)

# Group buys that finished before this date are archived.
ARCHIVE_CUTOFF = datetime(2023, 11, 1)
