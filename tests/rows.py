"""Small hand-made inputs. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from strideline import schemas

T0 = dt.datetime(2024, 3, 10, 6, 0, 0)


class Fetches:
    """Builds landing rows with increasing fetch ids and fetch times."""

    def __init__(self):
        self.rows = []
        self.next_id = 1

    def add(self, user_id, kind, date, payload=None, error=None, fetched_at=None, raw_text=False, fetch_id=None):
        fid = fetch_id if fetch_id is not None else self.next_id
        self.next_id = max(self.next_id, fid + 1)
        when = fetched_at or (T0 + dt.timedelta(minutes=len(self.rows)))
        date = dt.date.fromisoformat(date) if isinstance(date, str) else date
        text = payload if (raw_text or payload is None) else json.dumps(payload)
        self.rows.append((fid, user_id, kind, date, when, text, error))
        return fid

    def df(self, spark):
        return spark.createDataFrame(self.rows, schemas.RAW_FETCHES)


def activity(aid, start, seconds, metres, **extra):
    item = {"activityId": aid, "activityName": f"Session {aid}", "activityType": {"typeKey": "running"},
            "startTimeLocal": start, "duration": seconds, "calories": 100, "averageHR": 120, "maxHR": 150,
            "averageSpeed": 2.5, "elevationGain": 10.0}
    if metres is not None:
        item["distance"] = metres
    else:
        item["distance"] = None
    item.update(extra)
    return item


def golden_fetches() -> Fetches:
    """The four-user scenario: user 4 has no data at all."""
    f = Fetches()
    f.add(1, "activities", "2024-03-01", [
        activity(101, "2024-03-01 07:00:00", 1800, 5000.00),
        activity(102, "2024-03-01 23:59:59", 1830, 10005.00),
    ])
    f.add(1, "activities", "2024-03-03", [activity(None, "2024-03-03 00:00:00", 2700, None)])
    f.add(1, "activities", "2024-03-04", [activity(104, "2024-03-04 08:00:00", 600, 1000.00)])
    f.add(1, "activities", "2024-03-05", [activity(105, "2024-03-05 06:30:00", 14400, 165000.00)])
    f.add(1, "activities", "2024-03-06", [activity(106, None, 60, 10.00)])
    for user, day, rate in [(1, "2024-03-01", 52), (1, "2024-03-02", 60), (1, "2024-03-03", None), (1, "2024-03-05", 48),
                            (2, "2024-03-05", 80), (3, "2024-03-04", 180), (3, "2024-03-05", 0)]:
        f.add(user, "heart_rate", day, {"restingHeartRate": rate, "minHeartRate": 40, "maxHeartRate": 170})
    return f


#: Expected daily metrics: user, date, rate, count, km, minutes, age, score.
GOLDEN_METRICS = [
    (1, "2024-03-01", 52, 2, Decimal("15.01"), 61, Decimal("24.80"), 94),
    (1, "2024-03-02", 60, 0, Decimal("0.00"), 0, Decimal("26.00"), 92),
    (1, "2024-03-03", None, 1, Decimal("0.00"), 45, Decimal("24.80"), 94),
    (1, "2024-03-05", 48, 1, Decimal("165.00"), 240, Decimal("24.60"), 94),
    (2, "2024-03-05", 80, 0, Decimal("0.00"), 0, Decimal("28.00"), 88),
    (3, "2024-03-04", 180, 0, Decimal("0.00"), 0, Decimal("38.00"), 70),
    (3, "2024-03-05", 0, 0, Decimal("0.00"), 0, Decimal("25.00"), 94),
]


def wearers(spark, ids):
    return spark.createDataFrame([(i, None, T0, None, None) for i in ids], schemas.WEARERS)
