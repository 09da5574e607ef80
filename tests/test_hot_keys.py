"""Hot keys: one company with a third of all rows and one id copied many times."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from marketlake.operators.latest import latest_per_key

SCHEMA = (
    "_id STRING, atTime STRING, company STRING, media STRING, mention INT, "
    "positiveScore DOUBLE, negativeScore DOUBLE, positiveMention INT, negativeMention INT, score DOUBLE"
)


def made_up_rows(n: int = 3000) -> list[tuple]:
    # Made-up sentiment rows: HOT holds about 40% of them, id "copy" repeats 200 times.
    rng = random.Random(7)
    rows = []
    for i in range(n):
        company = "HOT" if rng.random() < 0.4 else f"C{rng.randrange(20)}"
        day = f"2023-0{rng.randrange(1, 4)}-1{rng.randrange(10)} 10:00:00"
        media = rng.choice(["forum", "microblog", None])
        score = round(rng.uniform(-1, 1), 4) if rng.random() > 0.1 else None
        rows.append((f"id{i}", day, company, media, rng.randrange(0, 20), 0.5, -0.5, 1, 1, score))
    copy = ("copy", "2023-01-10 10:00:00", "HOT", "forum", 3, 0.5, -0.5, 1, 1, 0.1235)
    rows += [copy] * 200
    return rows


def brute_force(rows):
    groups: dict = {}
    for r in rows:
        key = (r[1][:10], r[2], r[3])
        g = groups.setdefault(key, {"ids": set(), "mention": 0, "scores": []})
        g["ids"].add(r[0])
        g["mention"] += r[4]
        if r[9] is not None:
            g["scores"].append(Decimal(str(r[9])))
    out = {}
    for (day, company, media), g in groups.items():
        mean = None
        if g["scores"]:
            exact = sum(g["scores"]) / len(g["scores"])
            mean = float(exact.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
        out[(dt.date.fromisoformat(day), company, media)] = (len(g["ids"]), g["mention"], mean)
    return out


def test_latest_version_of_a_hot_key(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up versions: one key with 5000 versions, the latest twice on its time (larger id wins).
    rows = [("K", base + dt.timedelta(minutes=i), f"{i:06d}", float(i)) for i in range(5000)]
    rows += [("K", base + dt.timedelta(minutes=4999), "999999", -1.0)]
    rows += [("L", base, "000001", 1.0)]
    df = spark.createDataFrame(rows, "k STRING, loaded_at TIMESTAMP, _id STRING, v DOUBLE").repartition(8)
    got = {r["k"]: (r["_id"], r["v"], r["versions"]) for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {"K": ("999999", -1.0, 5001), "L": ("000001", 1.0, 1)}
