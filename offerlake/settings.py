"""Business constants of the tracker, used as keyword defaults by the jobs."""

# Publisher that every smart-offer member is linked to.
SYSTEM_PUBLISHER_ID = 1248

# A smart offer's publisher payout is its revenue times this markup.
PAYOUT_MARKUP = 1.3

# Ranking weight is revenue per this many clicks.
WEIGHT_SCALE = 100000

# A member with no conversions and more clicks than this is ranked "wait".
WAIT_CLICKS = 10000

# Synthetic conversions: a pair needs fewer conversions than the cap and at
# least (conversions + 1) * interval clicks; pairs at or below one interval
# are not considered at all.
CONVERSION_CAP = 2
CLICK_INTERVAL = 10000

# Marker prefix of synthetic transaction ids.
SYNTHETIC_PREFIX = "FK_"

# The tracker's local time is UTC+3; local days start at 21:00 UTC.
LOCAL_OFFSET_HOURS = 3

# Ranking categories, in report order.
CATEGORIES = ("good", "wait", "new")
