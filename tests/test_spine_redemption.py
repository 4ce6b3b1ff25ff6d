"""offer_redeemed on the spine against a pandas computation, for a campaign
matched on offer campaigns and one matched on discounts."""

import os

import pyarrow.parquet as pq
import pytest

from promolens.plans.measure import measure
from promolens.sources.tables import Warehouse


def _t(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()


@pytest.mark.parametrize("campaign", ["new_cust_welcome", "mass_may"])
def test_offer_redeemed(spark, data_dir, campaign):
    root = os.path.join(data_dir, "sf0.01")
    run = measure(spark, Warehouse(spark, root), [campaign], everything=True, features=False)
    s = run.settings[0]
    spine = run.spine.where("promo_period = 'promo_period'").toPandas()
    targets = {t.target_name: t for t in s.targets}
    offers = _t(root, "marketing_offers")
    offers = offers[offers.offer_redeemed_at.notna()]
    offer_keys = set(zip(offers.internal_user_id, offers.offer_campaign_name, offers.discount_name))
    grants = _t(root, "user_discounts").merge(_t(root, "discounts")[["id", "name"]].rename(columns={"id": "discount_id"}), on="discount_id")
    red = _t(root, "discount_redemptions")
    j = grants.merge(red, left_on=["id", "user_id"], right_on=["discount_or_promo_id", "internal_user_id"])
    disc_keys = set(zip(j.user_id, j.name))
    for r in spine.itertuples():
        t = targets[r.target_name]
        if s.offer_path == "offer":
            want = (r.user_id, t.offer_campaign_name, t.discount_name) in offer_keys
        elif s.offer_path == "discount":
            want = (r.user_id, t.discount_name) in disc_keys
        else:
            want = False
        assert r.offer_redeemed == want
    assert s.offer_path == {"new_cust_welcome": "offer", "mass_may": "discount"}[campaign]
