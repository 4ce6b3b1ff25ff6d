"""Messages, orders and visits made up for the tests, with edges and repeats."""

import datetime as dt

from promolens.operators import sends

from builders import SCHEMAS

T = dt.datetime(2024, 3, 9, 12, 30)  # clocks change the night after
SENDS = "send_id long, campaign string, target_name string, user_id long, sent_at timestamp_ntz, status string"
after = lambda **time: T + dt.timedelta(**time)


def frames(spark):
    sent = [(1, "c", "A", 1, T, "delivered"), (2, "c", "A", 1, after(days=3), "delivered"), (3, "c", "A", 2, T, "delivered"),
            (4, "c", "A", 3, T, "delivered"), (5, "c", "A", 4, T, "bounced"), (6, "c", "A", None, T, "delivered"), (7, "c", "B", 3, after(days=1), "delivered")]
    orders = [(10, after(days=1)), (11, after(days=28)), (12, after(hours=-1)), (13, after(hours=1)), (14, after(hours=2)), (15, after(days=28, seconds=1))]
    box = lambda key, user, status="delivered", kind="normal": (key, user, T.date(), "s", kind, status, 1, None, None)
    boxes = [box(10, 1), box(11, 2), box(12, 3), box(13, 3, "canceled"), box(14, 3, None), box(15, 3)]
    return (spark.createDataFrame(sent * 2, SENDS), spark.createDataFrame(orders * 2, "box_id long, ordered_at timestamp_ntz"),
            spark.createDataFrame(boxes * 2, SCHEMAS["order_boxes"]))


def test_delay_and_funnel(spark):
    sent, orders, boxes = frames(spark)
    ordered = sends.with_orders(sends.recipients(sent), orders, boxes)
    # user 3's order comes a second too late for A, but not for B
    late = (27 * 24 * 3600 + 1) / 3600
    assert {tuple(r) for r in sends.order_delay(ordered).collect()} == {("c", "A", 3, 1, 1, 2, (24 + 28 * 24) / 2), ("c", "B", 1, 0, 0, 1, late)}
    event = lambda user, at, name="Page Viewed": (1, user, name, at, at, None)
    web = [event(1, after(days=1, seconds=1), "Checkout Started"),  # after the order
           event(2, after(minutes=-1), "Checkout Started"), event(2, after(minutes=1)), event(2, after(days=28), "Checkout Started"),
           event(3, after(minutes=-1)), event(3, after(days=28, minutes=1)), event(None, after(days=1))]
    got = sends.funnel(ordered, spark.createDataFrame(web * 2, SCHEMAS["web_track_events"]))
    assert {tuple(r) for r in got.collect()} == {("c", "A", 3, 2, 2, 1), ("c", "B", 1, 1, 0, 0)}


def test_audit_tells_each_departure_from_the_design(spark):
    sent = sends.recipients(frames(spark)[0])
    members = [("c", "A", 1, True), ("c", "A", 9, True), ("c", "H", 3, False), ("c", "H", 8, False), ("c", "A", 3, True)]
    got = sends.audit(spark.createDataFrame(members, "campaign string, target_name string, user_id long, to_write boolean"), sent)
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("A", 9, "not_messaged", None), ("H", 3, "holdout_messaged", T), ("A", 2, "not_in_audience", T), ("B", 3, "not_in_audience", after(days=1))}
