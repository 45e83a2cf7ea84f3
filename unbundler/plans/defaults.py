"""Parameters the job entry points use when the caller gives none."""

import datetime as dt

# The batch a breakout job works on by default: an export date and a shop account.
DEFAULT_FILEDATE = dt.date(2019, 11, 22)
DEFAULT_ACCOUNT = "Kestrel Sound"
# Another shop account with bundle sales on that date.
LATER_ACCOUNT = "Bluefern Music"

# Audit values for archive rows built without writing them.
DEFAULT_CREATED_AT = dt.datetime(2020, 7, 10, 0, 0, 0)
DEFAULT_CREATED_BY = "SHOPDW\\svc_breakout"
