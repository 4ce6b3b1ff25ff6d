"""Campaign vocabulary: template columns, KPI switches and what they need.

The names below are the template's column headers and the KPI names shown
in reports; they must match the templates marketers fill in.
"""

from __future__ import annotations

# Settings columns of a campaign template (read from its first data row).
SETTINGS_COLUMNS = (
    "campaign_name", "campaign_short_name", "responder_action", "start_date",
    "promo_period_end_date", "post_promo_period_end_date", "long_term_end_date",
)

# The 24 KPI switches, in template order.
KPI_SWITCHES = (
    "cancelations", "cancelation_rate", "new_activations", "activation_rate",
    "reactivations", "reactivation_rate", "total_boxes_ordered", "avg_boxes_ordered",
    "gov", "aov", "desserts_ordered", "dessert_take_rate", "redeemed_offer_discount",
    "pct_redeemed", "total_active_at_end", "pct_active_at_end", "total_upgrades",
    "total_downgrades", "gift_cards_purchased", "total_ordered_week_4",
    "pct_ordered_week_4", "avg_num_boxes_first_4_weeks", "total_using_the_app",
    "num_referrals_sent",
)

# The two KPI parameters: box numbers and a delivery schedule name.
KPI_PARAMETERS = ("ordered_nth_box", "ordered_ds")

# The nine test-matrix columns, one row per test cell.
MATRIX_COLUMNS = (
    "test_group", "segment_group", "offer_group", "target_name",
    "creative_template_name", "population_name", "offer_campaign_name",
    "discount_name", "message_offer",
)

# Measurement periods: template column, period name, order.  All start at
# the campaign start date, so they are cumulative and overlap.
PERIOD_COLUMNS = (
    ("promo_period_end_date", "promo_period", 1),
    ("post_promo_period_end_date", "post_promo_period", 2),
    ("long_term_end_date", "long_term", 3),
)

# Identifier columns of a send list, in order of preference for matching.
IDENTIFIERS = ("user_id", "prospect_id", "external_id", "email")

# Feature families computed per user and period.
SUBSCRIPTION = "subscription_changes"
ACTIVE = "active_at_end"
BOXES = "boxes_ordered"
FOUR_WEEKS = "first_four_weeks"
PLAN = "plan_changes"
GIFT = "gift_card_purchase"
APP = "used_the_app"
REFERRALS = "referrals_sent"
OFFER = "offer_redeemed"

# KPI -> (kind, feature column(s), feature family).  Kinds: "users" counts
# members whose flag is true, "sum" adds a number, "ratio" divides
# numerator by denominator (N is the segment size).
KPI_DEFINITIONS = {
    "cancelations": ("users", "canceled", SUBSCRIPTION),
    "cancelation_rate": ("ratio", ("canceled", "N"), SUBSCRIPTION),
    "new_activations": ("users", "activated", SUBSCRIPTION),
    "activation_rate": ("ratio", ("activated", "N"), SUBSCRIPTION),
    "reactivations": ("users", "reactivated", SUBSCRIPTION),
    "reactivation_rate": ("ratio", ("reactivated", "N"), SUBSCRIPTION),
    "total_boxes_ordered": ("sum", "total_boxes_ordered", BOXES),
    "avg_boxes_ordered": ("ratio", ("total_boxes_ordered", "N"), BOXES),
    "gov": ("sum", "gov", BOXES),
    "aov": ("ratio", ("gov", "total_boxes_ordered"), BOXES),
    "desserts_ordered": ("sum", "desserts_ordered", BOXES),
    "dessert_take_rate": ("ratio", ("desserts_ordered", "total_boxes_ordered"), BOXES),
    "redeemed_offer_discount": ("users", "offer_redeemed", OFFER),
    "pct_redeemed": ("ratio", ("offer_redeemed", "N"), OFFER),
    "total_active_at_end": ("users", "active_at_end", ACTIVE),
    "pct_active_at_end": ("ratio", ("active_at_end", "N"), ACTIVE),
    "total_upgrades": ("users", "upgraded", PLAN),
    "total_downgrades": ("users", "downgraded", PLAN),
    "gift_cards_purchased": ("users", "gift_card_purchase", GIFT),
    "total_ordered_week_4": ("users", "ordered_week_4", FOUR_WEEKS),
    "pct_ordered_week_4": ("ratio", ("ordered_week_4", "N"), FOUR_WEEKS),
    "avg_num_boxes_first_4_weeks": ("ratio", ("num_boxes_first_4_weeks", "N"), FOUR_WEEKS),
    "total_using_the_app": ("users", "used_the_app", APP),
    "num_referrals_sent": ("sum", "num_referrals_sent", REFERRALS),
}

# Feature column -> family, for responder actions and rollups.
FEATURE_FAMILY = {
    "activated": SUBSCRIPTION, "reactivated": SUBSCRIPTION, "canceled": SUBSCRIPTION,
    "active_at_end": ACTIVE,
    "total_boxes_ordered": BOXES, "gov": BOXES, "desserts_ordered": BOXES,
    "num_boxes_first_4_weeks": FOUR_WEEKS, "ordered_week_4": FOUR_WEEKS,
    "upgraded": PLAN, "downgraded": PLAN,
    "gift_card_purchase": GIFT,
    "used_the_app": APP,
    "num_referrals_sent": REFERRALS, "sent_referral": REFERRALS,
    "offer_redeemed": OFFER,
}

BOOLEAN_FEATURES = (
    "offer_redeemed", "activated", "reactivated", "canceled", "active_at_end",
    "upgraded", "downgraded", "gift_card_purchase", "used_the_app", "sent_referral",
    "ordered_week_4",
)
NUMERIC_FEATURES = (
    "total_boxes_ordered", "gov", "desserts_ordered", "num_referrals_sent",
    "num_boxes_first_4_weeks",
)
