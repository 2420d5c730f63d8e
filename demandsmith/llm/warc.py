"""Web archives in WARC format, and an index of their captures in global order.

Tasks write archives. Each sorts its captures by URL key, time and id, and stores them as a run. Merge tasks
then each read one range of the order from all runs, through a loser tree, so that the index comes out as one
history after the other without a shuffle or a sort of all captures.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import lru_cache
from hashlib import sha256
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.storage import CommittedFile, open_store, stored
from demandsmith.session import ship_package

#: Payloads below this are stored again instead of being referred to.
LEAST_SHARED_BYTES = 100
RUN_ROWS, GROUP_ROWS, FAN_IN, KEYS_OF_RUN = 200_000, 2_000, 64, 32
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RUN_DDL = "run string, keys array<struct<url_key:string,captured_at:string,id:long>>"
INDEX_DDL = "place long, url_key string, captured_at string, id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sorts a site's pages together: the host's parts reversed, then path and sorted query, in lower case.

    Scheme, a leading www, default ports and fragments are left out. A URL that can't be read is its own key; null gives ''.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    port = "" if port in (None, {"http": 80, "https": 443}.get(parts.scheme)) else f":{port}"
    query = "&".join(sorted(parts.query.split("&")))
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' if query else ''}{query}".lower() if host else (url or "").lower()


def record(key: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None = None) -> bytes:
    """One capture as a compressed WARC record of its own; a revisit holds the payload's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    more = "" if refers_to is None else f"WARC-Refers-To: <urn:page:{refers_to}>\r\nWARC-Profile: {PROFILE}\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\nWARC-Record-ID: <urn:page:{'' if key is None else key}>\r\n"
            f"WARC-Target-URI: {quote(url or '', safe='/:?#[]@!$&()*+,;=%~')}\r\nWARC-Date: {date}\r\n{more}WARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n").encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> dict:
    """A record's id, type, size and digest of the full payload, what it refers to, and its payload (null for revisits).

    Raises ``ValueError`` if a response's payload doesn't have the digest that its header names.
    """
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    names = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(names["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), names["WARC-Payload-Digest"].removeprefix("sha256:")
    response = names["WARC-Type"] == "response"
    if response and (len(payload) != size or sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {names['WARC-Record-ID']}")
    page = [int(x) if (x := re.sub(r"\D", "", names.get(n, ""))) else None for n in ("WARC-Record-ID", "WARC-Refers-To")]
    return {"id": page[0], "record_type": names["WARC-Type"], "payload_bytes": size, "payload_digest": digest, "refers_to": page[1], "payload": payload if response else None}


class LoserTree:
    """Merges sorted iterators: inner nodes keep the loser of each match, so every next row costs one path of matches."""

    def __init__(self, runs: Iterable[Iterator[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * len(self.runs)
        self.winner = -1
        for k in range(len(self.runs)):
            self._play(k)

    def _beats(self, a: int, b: int) -> bool:
        one, other = self.heads[a], self.heads[b]
        return other is None or one is not None and (one, a) < (other, b)

    def _play(self, k: int) -> None:
        """Lets run ``k`` climb; the first to arrive at a node waits there."""
        node = (k + len(self.runs)) // 2
        while node:
            held = self.losers[node]
            if held < 0:
                self.losers[node] = k
                return
            if self._beats(held, k):
                self.losers[node], k = k, held
            node //= 2
        self.winner = k

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.heads[self.winner]) is not None:
            yield row
            k = self.winner
            self.heads[k] = next(self.runs[k], None)
            self._play(k)


def _order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2]


def _write_run(folder: str, rows: Iterable[tuple]) -> tuple[str, list[tuple]]:
    """Stores sorted (order, row) pairs as a run; returns its name and some places in the order at equal steps."""
    out, keys, held = CommittedFile(folder, "captures", ".parquet"), [], []
    with pq.ParquetWriter(out.stream, CAPTURE) as writer:
        def flush() -> None:
            keys.append(_order(held[0]))
            writer.write_table(pa.table([pa.array(c, f.type) for c, f in zip(zip(*held), CAPTURE)], schema=CAPTURE), row_group_size=GROUP_ROWS)
            held.clear()

        for _, row in rows:
            held.append(row)
            if len(held) == GROUP_ROWS:
                flush()
        if held:
            step = max(1, len(held) // KEYS_OF_RUN)
            keys += [_order(r) for r in held[::step]]
            flush()
    out.close()
    return out.name, keys[::max(1, len(keys) // KEYS_OF_RUN)]


def _described(runs: list[tuple[str, list[tuple]]]) -> pa.RecordBatch:
    """Runs as rows of RUN_DDL."""
    key = pa.struct([("url_key", pa.string()), ("captured_at", pa.string()), ("id", pa.int64())])
    keys = [[dict(zip(key.names, k)) for k in keys] for _, keys in runs]
    return pa.record_batch([pa.array([name for name, _ in runs], pa.string()), pa.array(keys, pa.list_(key))], ["run", "keys"])


def _read_run(store, path: str, low: tuple | None, high: tuple | None, closing: ExitStack) -> Iterator[tuple]:
    """The (order, row) pairs of a run that lie in [low, high); groups of rows outside are not read."""
    run = pq.ParquetFile(closing.enter_context(store.open_input_file(path)))
    for k in range(run.num_row_groups):
        known = run.metadata.row_group(k).column(0).statistics
        if known and known.has_min_max and (low is not None and known.max < low[0] or high is not None and known.min > high[0]):
            continue
        for row in zip(*(c.to_pylist() for c in run.read_row_group(k).columns)):
            order = _order(row)
            if (low is None or order >= low) and (high is None or order < high):
                yield order, row


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date_col: str | None = None) -> DataFrame:
    """Writes every page as a WARC record in ``folder`` and returns the index of captures, in global order.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES bytes, the one with the smallest id keeps the payload, and the others refer to it.
    ``date`` (ISO, UTC) is the time of all captures, or of those with a null in ``date_col``, a column of such text. Null html is an empty payload.
    Null ids, repeated ids and rows are archived as they are; rows that repeat the smallest id keep the payload too. The index, INDEX_DDL, is
    sorted by url_key, captured_at and id within each of its files; ``place`` rises along the order of all captures.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(date_col) if date_col else F.lit(date), F.lit(date)).alias("date"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("_digest")).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = rows.join(stored(shared, "shared-payloads"), F.col("digest") == F.col("_digest"), "left")
    linked = linked.select("id", "url", "date", "html", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, captures, runs = None, [], []
        for batch in batches:
            out = out or CommittedFile(folder, "pages", ".warc.gz")
            for key, url, when, text, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                data = record(key, url, when, text.encode("utf-8", "surrogatepass"), digest, first)
                row = (url_key(url), when, key, out.name, out.write(data), len(data))
                captures.append((_order(row), row))
            if len(captures) >= RUN_ROWS:
                runs.append(_write_run(folder, sorted(captures)))
                captures = []
        if captures:
            runs.append(_write_run(folder, sorted(captures)))
        if out:
            out.close()
        yield _described(runs)

    stretches = [stored(linked.mapInArrow(write, RUN_DDL), "capture-runs").collect()]
    while any(len(runs) > FAN_IN for runs in stretches):
        stretches = _narrowed(spark, folder, stretches)
    return _index(spark, folder, stretches)


def _ranges(runs: list, most: int) -> list[tuple[tuple | None, tuple | None]]:
    """At most ``most`` ranges [low, high) that hold about equally many of the runs' captures, in order."""
    keys = sorted(tuple(k) for r in runs for k in r["keys"])
    borders = sorted({keys[len(keys) * k // most] for k in range(1, most)}) if keys else []
    return list(zip([None, *borders], [*borders, None]))


def _narrowed(spark, folder: str, stretches: list[list]) -> list[list]:
    """Cuts stretches of the order that have too many runs into shorter ones with fewer runs each.

    Each task merges FAN_IN runs over one of FAN_IN ranges, so runs don't get longer, only narrower.
    """
    tasks, out = [], []
    for runs in stretches:
        if len(runs) <= FAN_IN:
            out.append(runs)
            continue
        names = sorted(r["run"] for r in runs)
        groups = [names[k:k + FAN_IN] for k in range(0, len(names), FAN_IN)]
        for low, high in _ranges(runs, FAN_IN):
            tasks += [(len(out), group, low, high) for group in groups]
            out.append([])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for k in batch.column(0).to_pylist():
                _, names, low, high = tasks[k]
                with ExitStack() as closing:
                    found = _described([_write_run(folder, LoserTree(_read_run(store, os.path.join(base, r), low, high, closing) for r in names))])
                yield pa.record_batch([pa.array([k]), *found.columns], ["task", *found.schema.names])

    for row in stored(spark.range(0, len(tasks), 1, len(tasks)).mapInArrow(merge, f"task long, {RUN_DDL}"), "capture-runs").collect():
        if row["keys"]:
            out[tasks[row["task"]][0]].append(row)
    return out


def _index(spark, folder: str, stretches: list[list]) -> DataFrame:
    """All captures in order; each task merges one range of it, which may begin and end within the captures of one URL."""
    total = max(1, sum(len(r["keys"]) for runs in stretches for r in runs))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = []
    for runs in stretches:
        names, share = sorted(r["run"] for r in runs), sum(len(r["keys"]) for r in runs) / total
        tasks += [(names, low, high) for low, high in _ranges(runs, max(1, round(parts * share)))]
    placed = CAPTURE.insert(0, pa.field("place", pa.int64()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for k in batch.column(0).to_pylist():
                names, low, high = tasks[k]
                with ExitStack() as closing:
                    merged = enumerate(LoserTree(_read_run(store, os.path.join(base, r), low, high, closing) for r in names), k << 40)
                    while held := [(place, *row) for place, (_, row) in islice(merged, GROUP_ROWS)]:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), placed)], schema=placed)

    return stored(spark.range(0, len(tasks), 1, len(tasks)).mapInArrow(merge, INDEX_DDL), "capture-index")


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The captures of ``index``, read from their archives and checked.

    Adds record_type, payload_bytes and payload_digest (of the full payload), refers_to and, if wanted, the payload itself,
    which is null for revisits. A damaged record ends the job.
    """
    ship_package(index.sparkSession)
    names = ["id", "record_type", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * payloads
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()] + [pa.binary()] * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        opened = lru_cache(maxsize=16)(lambda name: store.open_input_file(os.path.join(base, name)))
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                rows = [parsed(opened(f).read_at(n, at)) for f, at, n in zip(*(part.column(c).to_pylist() for c in ("file", "offset", "length")))]
                yield pa.record_batch([part.column("url_key"), part.column("captured_at"), *(pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds))], ["url_key", "captured_at", *names])

    dealt = index.repartition("file").sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, "url_key string, captured_at string, id long, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", payload binary" * payloads)
