"""Alerts for silent SKUs, on made-up reports."""

import datetime as dt

import pytest

from demandsmith import schemas
from demandsmith.streaming.silence_stream import SilenceStream

START = dt.datetime(2026, 1, 1)


def report(sku, day, site="ST-1"):
    return (START.date(), sku, site, 1, 0, 0, START + dt.timedelta(days=day))


REPORTS = [report("A", 0), report("B", 0), report("a ", 5, "ST-2"), report("C", 10), report("B", 21), report("A", 27), report("C", 31.5), report("A", 28),
           report(None, 60), report("B", 60.5), report(" ", 70), report("C", 71)]


def silences(rows):
    """From all reports at once: (SKU, last report, next report)."""
    clock, seen = max(r[6] for r in rows), {}
    for r in rows:
        if r[1] and r[1].strip():
            seen.setdefault(r[1].strip().upper(), []).append(r[6])
    found = set()
    for sku, times in seen.items():
        times.sort()
        for last, after in zip(times, [*times[1:], None]):
            if (after or clock) > last + dt.timedelta(days=21):
                found.add((sku, last, after))
    return found


def alerts(stream):
    rows = stream.alerts().collect()
    assert all(r.alert_at == r.last_report + dt.timedelta(days=21) for r in rows)
    assert len({(r.SKU, r.last_report) for r in rows}) == len(rows)
    return {(r.SKU, r.last_report, r.next_report) for r in rows}


@pytest.mark.parametrize("size", [1, 3, 5, 12])
def test_alerts_do_not_depend_on_batches(spark, scratch, size):
    stream = SilenceStream(spark, scratch)
    ordered = sorted(REPORTS, key=lambda r: r[6])
    for k in range(0, len(ordered), size):
        batch = spark.createDataFrame(ordered[k:k + size], schemas.SITE_SALES)
        # A batch that is run again, as after a stop, changes nothing. Every alert is there as soon as the clock passes it.
        for _ in range(1 + (k == size)):
            stream.process_batch(batch, k // size)
            assert alerts(stream) == silences(ordered[:k + size])


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch):
    ordered = sorted(REPORTS, key=lambda r: r[6])
    for part in (ordered[:4], ordered[4:7], ordered[7:]):
        spark.createDataFrame(part, schemas.SITE_SALES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        found = SilenceStream(spark, f"{scratch}/state").run_available(f"{scratch}/landing")
    assert found.count() == len(silences(REPORTS))
    assert alerts(SilenceStream(spark, f"{scratch}/state")) == silences(REPORTS)
