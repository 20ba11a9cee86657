"""Web archives with an index that finds captures by range reads.

Pages are ordered by their URL with the host reversed, so that a site's captures lie together.  Each task writes one
archive and one index file beside it.  An index file holds compressed blocks of sorted capture lines and, at its
end, a sparse directory with the first key of every block.  A look-up searches the directory, reads one block,
searches that, and reads the record; only the first key of each file is ever gathered in one place.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root

#: Payloads from this size on are stored once; captures per index block; bytes of an archive read at a time.
SHARED_FROM, BLOCK_LINES, WINDOW = 100, 1_000, 1 << 21
TIME = "2000-01-01T00:00:00Z"
CAPTURES = "key string, page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: ``com,example)/path`` and the page id, written so that text order is number order."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)), r"^www\.", "")
    rest = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), "#.*$", "")
    number = F.coalesce(F.lpad((page_id.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("decimal(20,0)").cast("string"), 20, "0"), F.lit("-"))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"\s", "%20"), F.lit(" "), number)


def _record(row: dict) -> bytes:
    """One capture as a compressed WARC record; a revisit has the response's headers but not its body."""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    name = lambda i: f"<urn:page:{i}>"
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {name(row['page_id'])}", f"WARC-Date: {TIME}",
            f"WARC-Target-URI: {''.join((row['url'] or '').splitlines())}", f"WARC-Payload-Digest: sha256:{row['payload_digest']}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(row['refers_to'])}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 4, mtime=0)


def _parse(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if name in (None, "None") else int(name)
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"][10:-1]) if revisit else None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]) if revisit else len(payload), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; returns ``first_key, name, captures`` for each archive.

    Of equal payloads of 100 bytes and more, the one with the smallest page id is stored and the others refer to it.
    Null pages are stored as empty ones, and null URLs under an empty host.  A repeated row is written as often as
    it is given.  File names are new in every attempt, so a task that runs again leaves no half-written file in the
    result.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("payload_digest"), capture_key(F.col(url), F.col(page_id)).alias("key"))
    # Payloads are shuffled once: which captures are revisits is told by rows without one that sort before them.
    brief = rows.select("page_id", "key", "payload_digest", F.octet_length("payload").alias("size")).where(F.col("size") >= SHARED_FROM)
    shared = brief.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    told = brief.join(shared, "payload_digest").where(again).select("key", "payload_digest", F.col("refers_to").alias("page_id")).distinct()
    rows = rows.unionByName(told, allowMissingColumns=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, lines, blocks, first, at, total = uuid.uuid4().hex, [], [], None, 0, 0
        revisits: dict[tuple[str, str], int] = {}
        with store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as archive, store.open_output_stream(f"{root}/{name}.idx", compression=None) as index:
            def close_block() -> None:
                packed = gzip.compress("\n".join(lines).encode(), mtime=0)
                blocks.append([lines[0].rsplit(" ", 2)[0], index.tell(), len(packed)])
                index.write(packed)
                lines.clear()

            for batch in batches:
                for row in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                    capture = row["key"], row["payload_digest"]
                    if row["payload"] is None:
                        if revisits and next(iter(revisits))[0] != row["key"]:
                            revisits.clear()
                        revisits[capture] = int(row["page_id"])  # the response's id
                        continue
                    row |= {"page_id": None if row["page_id"] is None else int(row["page_id"]), "refers_to": revisits.get(capture),
                            "record_type": "revisit" if capture in revisits else "response"}
                    record = _record(row)
                    archive.write(record)
                    first = row["key"] if first is None else first
                    lines.append(f"{row['key']} {at} {len(record)}")
                    at, total = at + len(record), total + 1
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
            directory = gzip.compress(json.dumps(blocks).encode(), mtime=0)
            index.write(directory + len(directory).to_bytes(8, "little"))
        if total:
            yield pd.DataFrame({"first_key": [first], "name": [name], "captures": [total]})

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", F.col("payload").isNotNull())
    return ordered.mapInPandas(write, "first_key string, name string, captures long").checkpoint()


class Archive:
    """One archive and its index, read by ranges."""

    def __init__(self, folder: str, name: str):
        store, root = fs.FileSystem.from_uri(folder)
        self.index, self.records = store.open_input_file(f"{root}/{name}.idx"), store.open_input_file(f"{root}/{name}.warc.gz")
        end = self.index.size()
        size = int.from_bytes(self.index.read_at(8, end - 8), "little")
        self.blocks = json.loads(gzip.decompress(self.index.read_at(size, end - 8 - size)))
        self.firsts = [b[0] for b in self.blocks]
        self.open_block, self.keys, self.places, self.start, self.window = -1, [], [], 0, b""

    def _open(self, number: int) -> None:
        if number != self.open_block:
            _, at, size = self.blocks[number]
            lines = [line.rsplit(" ", 2) for line in gzip.decompress(self.index.read_at(size, at)).decode().split("\n")]
            self.open_block, self.keys, self.places = number, [x[0] for x in lines], [(int(x[1]), int(x[2])) for x in lines]

    def _read(self, at: int, size: int) -> bytes:
        if not self.start <= at <= at + size <= self.start + len(self.window):
            self.start, self.window = at, self.records.read_at(max(size, WINDOW), at)
        return self.window[at - self.start:at - self.start + size]

    def find(self, key: str) -> Iterator[dict]:
        """Every capture with this key; equal keys may run over several blocks."""
        for number in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            self._open(number)
            for place in self.places[bisect_left(self.keys, key):bisect_right(self.keys, key)]:
                yield {"key": key} | _parse(self._read(*place))


def read_captures(keys: DataFrame, archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The captures under each distinct ``key`` of ``keys``, read from the archives; keys without one give no row.

    ``archives`` is what :func:`write_archives` returned: one small row per file, at most as many as that job had
    tasks.  Keys are sorted, so each task reads a few files from front to back.
    """
    files = sorted((r.first_key, r.name) for r in archives.select("first_key", "name").collect())
    shared = keys.sparkSession.sparkContext.broadcast(files)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts, at, archive = [f for f, _ in shared.value], None, None
        for batch in batches:
            found, held = [], 0
            for key in batch["key"]:
                if (file := bisect_right(firsts, key) - 1) < 0:
                    continue
                if file != at:
                    at, archive = file, Archive(folder, shared.value[file][1])
                for capture in archive.find(key):
                    found.append(capture if payloads else capture | {"payload": None})
                    held += len(found[-1]["payload"] or b"")
                if held > WINDOW * 8:
                    yield _captures(found)
                    found, held = [], 0
            yield _captures(found)

    return keys.select("key").where("key is not null").distinct().repartitionByRange("key").sortWithinPartitions("key").mapInPandas(read, CAPTURES)


def _captures(found: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(found, columns=[c.split(" ")[0] for c in CAPTURES.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
