"""Small random sales tables for tests, with the dirt of a real feed. All records are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def feed_rows(rng, lengths, end=dt.date(2017, 8, 15), families=("BREAD", "MILK", "bread ")):
    """Records of one series for each of ``lengths``, which is its number of days up to ``end``."""
    rows, number = [], 0
    for i, days in enumerate(lengths):
        for back in range(days - 1, -1, -1):
            day = end - dt.timedelta(back)
            if back not in (0, days - 1) and rng.random() < 0.2:
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                number += 1
                arrived = dt.datetime.combine(day, dt.time(7)) + dt.timedelta(days=rng.choice([1, 1, 1, 2, 5, 9]), minutes=number)
                sales = rng.choice([0.0, 0.0, round(rng.random() * 50, 3), float(rng.randrange(30))])
                rows.append((number, day, i // len(families) + 1, families[i % len(families)], sales,
                             rng.choice([None, 0, 0, 3]), arrived))
                if rng.random() < 0.05:
                    rows.append(rows[-1])
        number += 1
        rows.append((number, end, i + 1, None, 1.0, 0, dt.datetime(2017, 8, 16)))
        rows.append((number + 1, end, i + 1, "MILK", rng.choice([None, -1.0, float("nan")]), 0, dt.datetime(2017, 9, 16)))
        number += 1
    return rows


FEED = pa.schema([("id", pa.int64()), ("date", pa.date32()), ("store_nbr", pa.int64()), ("family", pa.string()),
                  ("sales", pa.float64()), ("onpromotion", pa.int64()), ("ingested_at", pa.timestamp("us"))])
EVENTS = pa.schema([("date", pa.date32()), ("type", pa.string()), ("locale", pa.string()), ("locale_name", pa.string()),
                    ("description", pa.string()), ("transferred", pa.bool_())])
STORES = pa.schema([("store_nbr", pa.int64()), ("city", pa.string()), ("state", pa.string()), ("type", pa.string()),
                    ("cluster", pa.int64())])


def write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def current(rows) -> pd.DataFrame:
    """The latest valid record per store, family and day."""
    df = pd.DataFrame(rows, columns=FEED.names).drop_duplicates("id")
    df = df[df.family.notna() & (df.sales >= 0)]
    return df.sort_values(["ingested_at", "id"]).drop_duplicates(["store_nbr", "family", "date"], keep="last")


def daily_panel(rows) -> dict:
    """Sales by date of every series, with a zero for each day that was not reported."""
    panel = {}
    for key, part in current(rows).groupby(["store_nbr", "family"]):
        known = dict(zip(part.date, part.sales))
        days = (max(known) - min(known)).days
        panel[key] = {min(known) + dt.timedelta(i): known.get(min(known) + dt.timedelta(i), 0.0) for i in range(days + 1)}
    return panel
