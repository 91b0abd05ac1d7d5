"""Dispatch over the whole log equals a plain loop over its rounds."""

import datetime as dt

import duckdb
import pytest

from hatchery.plans import rounds


def plain_rounds(base, seconds, max_load, hold):
    def read(table, columns):
        rows = duckdb.sql(f"SELECT {columns}, epoch_us(ingest_time) // {seconds * 1_000_000} FROM '{base}/{table}.parquet' ORDER BY seq")
        return rows.fetchall()

    orders, couriers, routes = (
        read("order_events", "order_id, location, status, seq"), read("courier_updates", "courier"), read("route_updates", "location, route"),
    )
    ready = {}
    for order, location, status, seq, at in orders:
        if status == "EggIsReady":
            ready.setdefault(order, (seq, order, location, at))
    turns, waiting, out = seconds // hold, [], set()
    for r in sorted({row[-1] for log in (orders, couriers, routes) for row in log}):
        waiting = sorted(waiting + [x for x in ready.values() if x[3] == r])
        known = {location: route for location, route, at in routes if at <= r}
        names = sorted({name for name, at in couriers if at <= r and name is not None}, key=lambda x: x.encode())
        admitted, shipped, taken = {}, {}, {}
        for seq, order, location, _ in waiting:
            if location is not None and known.get(location) is not None and admitted.get(location, 0) < max_load * turns:
                k = sum(admitted.values())
                admitted[location] = admitted.get(location, 0) + 1
                if k < len(names) * turns:
                    shipped[order] = names[k % len(names)]
                    taken[location] = taken.get(location, 0) + 1
        end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(r + 1) * seconds)
        for _, order, location, _ in waiting:
            why = "shipped" if order in shipped else "no_route" if location is None or known.get(location) is None else (
                "at_capacity" if taken.get(location, 0) >= max_load * turns else "no_courier")
            out.add((end, order, location, why, shipped.get(order)))
        waiting = [x for x in waiting if x[1] not in shipped]
    return out


@pytest.mark.parametrize("hold", [8, 5 * 86400])
def test_rounds_equal_a_plain_loop(spark, sf0001, hold):
    week = 7 * 86400
    found = [tuple(r) for r in rounds.dispatch_replay_rounds(spark, sf0001, week, 2, hold).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_rounds(sf0001, week, 2, hold)
