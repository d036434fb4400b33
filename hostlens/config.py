"""Study constants: tiers, role, dates, horizons and the report labels.

Every value here is a default. Operators take them as parameters so that a
different study (other tiers, another launch date, other horizons) needs no
code change.
"""

from __future__ import annotations

from datetime import date

# Role and the two top sales tiers that make a user a "top host".
HOST_ROLE = "show_host"
SELLER_ROLE = "seller"
TOP_TIERS = ("Segment 4: $25k to $200k", "Segment 5: >=$200k")

# Day live selling shows launched on the marketplace (era flags compare to it).
LAUNCH_DATE = date(2022, 9, 22)

# Snapshot date of the warehouse extract the reports describe; pass another
# as_of to report on another day. Reports never read the wall clock.
DEFAULT_AS_OF = date(2025, 7, 1)

# Length of the before/after comparison period, in days.
PERIOD_DAYS = 365

# Early-performance horizons after host activation, in days.
FIRST_N_HORIZONS = (30, 365)

# Period labels.
POST_LABEL = "post_365_days_of_host_activation"
PRIOR_LABEL = "prior_365_days_of_host_activation"

# Channel labels from the seller's point of view (order_type).
ORDER_TYPE_PLATFORM = "platform_order"
ORDER_TYPE_OWN_SHOW = "show_order"
ORDER_TYPE_OTHER_SHOW = "sold_by_other_hosts_through_st_show"

# Channel labels from the credited host's point of view (sold_type).
SOLD_OWN = "show_order_own_listing"
SOLD_COMMUNITY = "show_order_community_listing"
SOLD_PLATFORM = "platform_order"

# Prior-seller flag and era flag values, exactly as the reports print them.
YES, NO = "Yes", "No"
ERA_YES, ERA_NO = "yes", "no"

# Ramp buckets on days from host activation to first top tier.
# Each entry: (inclusive upper bound in days, long label, short label);
# the last bucket also takes NULL.
RAMP_BUCKETS = (
    (10, "within_10_days", "atleast_10_days"),
    (30, "within_10_to_30_days", "between_10_to_30_days"),
    (90, "within__30_to_90_days", "between_30_to_90_days"),
    (120, "within__90_to_120_days", "between_90_to_120_days"),
    (364, "within__120_to_365_days", "between_120_to_365_days"),
    (499, "within__365_to_500_days", "between_120_to_500_days"),
)
RAMP_LAST_LONG = "more_than_500_days"
RAMP_LAST_SHORT = "more_than_500_days"

# Recency buckets on days since the last show: (exclusive lower bound, label),
# highest first; anything else, NULL included, is an active host.
RECENCY_BUCKETS = (
    (365, "More than 12 months since last show hosted"),
    (120, "More than 6 to 12 months since last show hosted"),
    (30, "More than 1 to 6 months since  last show hosted"),
)
RECENCY_ACTIVE = "active_host"

# Sales band of each tier label, in cents, read from the label text: lower bound
# inclusive, upper bound exclusive, None for unbounded. Tier 0 means no sales.
TIER_BANDS_CENTS = (
    ("Segment 0: $0", None, 1),
    ("Segment 1: <$500", 1, 50_000),
    ("Segment 2: $500 to $5k", 50_000, 500_000),
    ("Segment 3: $5k to $25k", 500_000, 2_500_000),
    ("Segment 4: $25k to $200k", 2_500_000, 20_000_000),
    ("Segment 5: >=$200k", 20_000_000, None),
)

# Days of sales before a tier entry compared with the tier's band.
TRAILING_DAYS = 365
