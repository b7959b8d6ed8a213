"""Write web pages as WARC archives with a capture index, and look captures up again.

Pages are sorted by their URL with the host's labels reversed
(``com,example,blog)/path``), so the captures of a site lie together.  Each task
writes two files: an archive of separately compressed WARC records, and an index
of its captures.  An index file has two levels: compressed blocks of sorted
capture lines, and behind them a sparse directory with the first key, position
and size of each block.  A lookup bisects the list of files, then the directory,
reads one block, bisects that, and reads just the record's range.

Of equal payloads only one is stored; its copies are ``revisit`` records that
refer to it.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaylens.llm.common import file_store, shared_folder, stored, utf8

#: Captures in an index block.
BLOCK = 1000

FILES = "first_url_key string, first_id long, index_file string, archive_file string, n_captures long"
CAPTURES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

#: Payload sizes of responses that a reading task remembers for their revisits.
REMEMBERED = 100_000

#: A range read fetches neighbouring records together up to this many bytes.
READ_AHEAD = 4 << 20


def escaped(url: str) -> str:
    """The URL as it stands in a header line: blanks and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def url_key(url: str) -> str:
    """The URL in sorting form: host labels reversed, lower case, without scheme, ``www`` and fragment."""
    url = escaped(url)
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:  # for instance a malformed IPv6 host
        return url.lower()
    labels = re.sub(r"^www\d*\.", "", host).split(".")
    return f"{','.join(reversed(labels))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _record(page: int | None, url: str, payload: bytes, digest: str, refers_to: dict | None, date: str) -> bytes:
    """One WARC record, compressed by itself as archives do, so that it can be read alone."""
    revisit = refers_to is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {escaped(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to['page_id']}>",
            f"WARC-Refers-To-Target-URI: {escaped(refers_to['url'])}",
        ]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """(headers, payload) of one compressed WARC record."""
    head, _, rest = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


class _Writer:
    """The archive and index file of one task."""

    def __init__(self, folder: str):
        name = f"{folder}/part-{uuid.uuid4().hex}"
        self.archive_file, self.index_file = name + ".warc.gz", name + ".idx"
        self.archive, self.index = (s.open_output_stream(p, compression=None) for s, p in map(file_store, (self.archive_file, self.index_file)))
        self.at = self.index_at = self.captures = 0
        self.block: list[tuple] = []
        self.directory: list[tuple] = []

    def add(self, key: str, page: int | None, record: bytes) -> None:
        self.archive.write(record)
        self.block.append((key, page, self.at, len(record)))
        self.at += len(record)
        self.captures += 1
        if len(self.block) == BLOCK:
            self.end_block()

    def end_block(self) -> None:
        if self.block:
            raw = zlib.compress(json.dumps(self.block).encode(), 1)
            self.directory.append((*self.block[0][:2], self.index_at, len(raw)))
            self.index.write(raw)
            self.index_at += len(raw)
            self.block = []

    def close(self) -> tuple:
        self.end_block()
        raw = zlib.compress(json.dumps(self.directory).encode(), 1)
        self.index.write(raw + len(raw).to_bytes(8, "little"))
        self.archive.close()
        self.index.close()
        return (*self.directory[0][:2], self.index_file, self.archive_file, self.captures)


def _order(key: str, page: int | None) -> tuple:
    return key.encode(), page is not None, page or 0  # as Spark sorts: by bytes, nulls first


def revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """(url_key, page_id, refers_to) of pages whose payload equals that of a page with a smaller id."""
    large = pages.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull()).select("url_key", "page_id", "url", F.sha2("payload", 256).alias("digest"))
    first = large.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    # Stored apart from the count, so that the join may split a payload that very many pages share.
    shared = stored(first.where("copies > 1").select("digest", "refers_to"), "shared-payloads")
    found = large.join(shared, "digest").where("page_id <> refers_to.page_id")
    return found.select("url_key", "page_id", "refers_to").distinct()


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 100, date: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Write one record per page and return the list of files with their first keys.

    A null payload is an empty one, a null URL an empty URL.  Pages without id are
    always stored in full.  Payloads below
    ``min_revisit_bytes`` are always stored in full.  Repeated rows give repeated
    records.  An empty table writes nothing.  If a task runs twice, the list
    names the files of one run.
    """
    folder = shared_folder(pages.sparkSession, "warc")

    def write(batches):
        writer, revisit = None, (None, None, None)
        for batch in batches:
            writer = writer or (_Writer(folder) if batch.num_rows else None)
            for at in range(0, batch.num_rows, 256):  # so that few payloads are held twice
                for r in batch.slice(at, 256).to_pylist():
                    if r["refers_to"]:  # stands right before the page that it is about
                        revisit = (r["url_key"], r["page_id"], r["refers_to"])
                        continue
                    refers_to = revisit[2] if revisit[:2] == (r["url_key"], r["page_id"]) else None
                    record = _record(r["page_id"], r["url"], r["payload"], hashlib.sha256(r["payload"]).hexdigest(), refers_to, date)
                    writer.add(r["url_key"], r["page_id"], record)
        if writer and writer.captures:
            row = writer.close()
            types = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=[c.split()[0] for c in FILES.split(", ")])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"), utf8(payload_col).alias("payload"))
    keyed = with_url_key(rows)
    # Payloads are shuffled once: what a page refers to travels as a row of its own to the same place.
    both = keyed.unionByName(revisits(keyed, min_revisit_bytes), allowMissingColumns=True)
    in_order = both.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", F.col("refers_to").isNull())
    return stored(in_order.mapInArrow(write, FILES), "warc-files")


def _url_keys(urls: pd.Series) -> pd.Series:
    return urls.map(url_key)


def with_url_key(df: DataFrame) -> DataFrame:
    """Add ``url_key`` for the column ``url``."""
    return df.withColumn("url_key", F.pandas_udf(_url_keys, "string")(F.coalesce("url", F.lit(""))))


class Archive:
    """Finds captures by key and page id in the files of ``write_archives``."""

    def __init__(self, files: list[tuple]):
        self.files = sorted(files, key=lambda f: _order(f[0], f[1]))
        self.first = [_order(f[0], f[1]) for f in self.files]
        self.open: dict[str, object] = {}
        self.directories: dict[int, tuple[list, list]] = {}
        self.blocks: dict[tuple[int, int], tuple[list, list]] = {}
        self.window = ("", 0, b"")
        self.sizes: dict[int, int] = {}

    def _file(self, name: str):
        if name not in self.open:
            if len(self.open) > 50:
                self.open.popitem()[1].close()
            store, path = file_store(name)
            self.open[name] = store.open_input_file(path)
        return self.open[name]

    def _directory(self, i: int) -> tuple[list, list]:
        if i not in self.directories:
            f = self._file(self.files[i][2])
            end = f.size() - 8
            size = int.from_bytes(f.read_at(8, end), "little")
            rows = json.loads(zlib.decompress(f.read_at(size, end - size)))
            self.directories = {i: ([_order(*r[:2]) for r in rows], rows), **dict(list(self.directories.items())[:7])}
        return self.directories[i]

    def _block(self, i: int, j: int) -> tuple[list, list]:
        if (i, j) not in self.blocks:
            _, _, at, size = self._directory(i)[1][j]
            rows = json.loads(zlib.decompress(self._file(self.files[i][2]).read_at(size, at)))
            self.blocks = {(i, j): ([_order(*r[:2]) for r in rows], rows), **dict(list(self.blocks.items())[:7])}
        return self.blocks[i, j]

    def find(self, key: str, page: int | None) -> bytes | None:
        """The compressed record of a capture, or None."""
        wanted = _order(key, page)
        i = bisect_right(self.first, wanted) - 1
        if i < 0:
            return None
        j = bisect_right(self._directory(i)[0], wanted) - 1
        orders, rows = self._block(i, j)
        k = bisect_right(orders, wanted) - 1
        if orders[k] != wanted:
            return None
        return self._range(self.files[i][3], *rows[k][2:])

    def payload_size(self, key: str, page: int) -> int:
        """Size of a response's payload, remembered for further revisits of it."""
        if page not in self.sizes:
            if len(self.sizes) >= REMEMBERED:
                self.sizes.clear()
            self.sizes[page] = len(parse_record(self.find(key, page))[1])
        return self.sizes[page]

    def _range(self, name: str, at: int, size: int) -> bytes:
        """A range of an archive; the bytes behind it are kept, as lookups come in key order."""
        held, start, data = self.window
        if held != name or not start <= at <= at + size <= start + len(data):
            near = held == name and 0 <= at - start - len(data) < READ_AHEAD
            data, start = self._file(name).read_at(max(size, READ_AHEAD if near else 1 << 16), at), at
            self.window = (name, start, data)
        return data[at - start : at - start + size]


def read_captures(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look each wanted (page_id, url) up in the archives and describe its record.

    A revisit's size comes from the response that it refers to, which is found
    through the index as well.  Captures that aren't there give no row.
    """
    listed = [tuple(r) for r in files.collect()]  # one row per pair of files

    def read(batches):
        archive = Archive(listed)
        for batch in batches:
            rows = []
            for page, key in zip(batch.column("page_id").to_pylist(), batch.column("url_key").to_pylist()):
                raw = archive.find(key, page)
                if raw is None:
                    continue
                headers, payload = parse_record(raw)
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if headers["WARC-Type"] == "response":
                    if hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"page {page}: the stored payload doesn't match its digest")
                    rows.append((page, len(payload), digest, "response", None))
                else:
                    original = int(headers["WARC-Refers-To"].removeprefix("<urn:page:")[:-1])
                    size = archive.payload_size(url_key(headers["WARC-Refers-To-Target-URI"]), original)
                    rows.append((page, size, digest, "revisit", original))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in CAPTURES.split(", ")])

    keyed = with_url_key(wanted.select(F.col("page_id").cast("long"), "url"))
    in_order = keyed.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return in_order.mapInArrow(read, CAPTURES)
