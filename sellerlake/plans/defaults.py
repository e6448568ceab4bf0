"""Default parameters of the packaged jobs.

The windows cover the whole order history (bought 2023-2024, paid and shipped into
early 2025), so a packaged job runs over the whole tables.
"""

import datetime as dt

START = dt.date(2023, 1, 1)
END = dt.date(2026, 1, 1)
AS_OF = dt.date(2025, 1, 1)
SESSIONS_MONTH = dt.date(2024, 6, 1)
COGS_AFTER = dt.date(2022, 12, 31)
FIRST_MONTH = dt.date(2023, 1, 1)
LAST_MONTH = dt.date(2025, 2, 1)
# Marketplace event days counted as promotion days.
PROMOTION_DAYS = [
    dt.date(2023, 7, 11), dt.date(2023, 7, 12), dt.date(2023, 11, 24), dt.date(2023, 11, 27),
    dt.date(2024, 7, 16), dt.date(2024, 7, 17), dt.date(2024, 11, 29), dt.date(2024, 12, 2),
]
# Supplier codes that must be paid through a corporate account.
CORPORATE_SUPPLIERS = ["SUP00010", "SUP00027", "SUP00085"]
PLATFORM_TAG = "TM"
OWNER_ID = 8
