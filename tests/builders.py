"""Small made-up warehouse tables for tests."""

import datetime as dt
from decimal import Decimal

from promolens.spec import KPI_SWITCHES

SCHEMAS = {
    "campaign_files": "file_path string, line_no int, line binary",
    "user_accounts": "internal_user_id bigint, internal_marketing_prospect_id bigint, external_id string, email string, created_at timestamp_ntz",
    "membership_changes": "change_id bigint, user_id bigint, created_at timestamp_ntz, change_type int",
    "order_boxes": "box_id bigint, internal_user_id bigint, delivery_date date, delivery_schedule_name string, delivery_schedule_type string, status string, nth_delivery int, gov decimal(18,2), dessert_plates int",
    "web_track_events": "event_id bigint, user_id bigint, event string, client_timestamp timestamp_ntz, received_at timestamp_ntz, properties string",
    "app_events": "app_event_id bigint, platform string, external_user_id string, event string, client_timestamp timestamp_ntz, received_at timestamp_ntz",
    "gift_card_orders": "gift_card_order_id bigint, sender_internal_user_id bigint, gift_card_order_placed_at timestamp_ntz, amount decimal(18,2), recipient_email string",
    "referral_invites": "invite_id bigint, referrer_internal_user_id bigint, sent_to_email string, sent_at timestamp_ntz",
    "marketing_offers": "offer_id bigint, internal_user_id bigint, offer_campaign_name string, discount_name string, offer_created_at timestamp_ntz, offer_redeemed_at timestamp_ntz",
    "discounts": "id bigint, name string, percent_off int, created_at timestamp_ntz",
    "user_discounts": "id bigint, discount_id bigint, user_id bigint, granted_at timestamp_ntz",
    "discount_redemptions": "redemption_id bigint, internal_user_id bigint, discount_or_promo_id bigint, redeemed_at timestamp_ntz",
}

HEADER = ("campaign_name,campaign_short_name,responder_action,start_date,promo_period_end_date,"
          "post_promo_period_end_date,long_term_end_date," + ",".join(KPI_SWITCHES)
          + ",ordered_nth_box,ordered_ds,test_group,segment_group,offer_group,target_name,"
          "creative_template_name,population_name,offer_campaign_name,discount_name,message_offer")


def template_lines(settings: list[str], matrix: list[list[str]]) -> list[str]:
    """A template: header, then the first row carrying the settings (29
    settings cells + 2 parameters) and matrix rows (9 cells each)."""
    n_settings = 7 + len(KPI_SWITCHES) + 2
    assert len(settings) == n_settings
    lines = [HEADER]
    for i, row in enumerate(matrix):
        head = settings if i == 0 else [""] * n_settings
        lines.append(",".join(_quote(c) for c in head + row))
    return lines


def _quote(cell: str) -> str:
    if any(ch in cell for ch in ',"'):
        return '"' + cell.replace('"', '""') + '"'
    return cell


def file_rows(path: str, lines: list, encoding: str = "utf-8"):
    return [(path, i + 1, bytearray(l if isinstance(l, bytes) else l.encode(encoding))) for i, l in enumerate(lines)]


def write_tables(spark, folder: str, tables: dict):
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
