"""Default job parameters."""

from datetime import date, datetime

from viewlake.periods import Period

# The reporting month and author nationality requested by the business.
MONTH = date(2021, 12, 1)
NATIONALITY = "Singaporeans"

# The date of the first delivery loaded and exported after month-end close.
MONTH_CLOSE = date(2022, 1, 1)

# The Christmas morning outage and the movie whose corrupted file caused it.
OUTAGE = Period(datetime(2021, 12, 25, 7), datetime(2021, 12, 25, 12))
OUTAGE_TITLE = "The Velmorrow Tide"

# Training cutoff: viewing models train on sessions that started before the month's last week.
TRAINING_END = datetime(2021, 12, 25)
