"""Raw landing files: back-to-back JSON envelopes, plain or gzip, any file name.

Files are read whole with the `binaryFile` source (one row per file; a raw
file holds at most a few dozen envelopes) and split on the executors by a
small pandas function.  The codec comes from the gzip magic bytes, not the
name, so a gzip file without `.gz` is not silently read as garbage, and a
file that cannot be decoded fails the task instead of yielding zero rows.

Splitting: envelopes are compact JSON objects whose first key is
`messageType`.  Any quote inside a string value is escaped, so the
unescaped text `{"messageType"` can only start an envelope; cutting there is
exact even when a message contains `}{` or an escaped `{\\"messageType\\"`.  A
file that does not follow that framing (another first key, pretty-printed
JSON) falls back to a brace scanner that tracks strings and escapes.

Folder selection: a landing prefix yyyy/MM/dd[/HH] is matched against both
the bare layout and the year=/month=/day=/hour= layout by listing only
those folders, so other days' files are never opened.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.schemas import ENVELOPE_SCHEMA
from tollgate.session import path_exists, prepare

ANCHOR = '{"messageType"'
SPLIT_SCHEMA = "source_file string, position int, envelope string"
# The same, with the landing time (file modification time) of each envelope's file.
LANDED_SPLIT_SCHEMA = SPLIT_SCHEMA + ", landed_at timestamp"

_STRUCTURAL = re.compile(r'[{}"\\]')


def decode_raw(data: bytes) -> str:
    """Bytes of a raw file to text: gzip (any number of members) or plain UTF-8."""
    if data[:2] == b"\x1f\x8b":
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error) as exc:
            raise ValueError(f"corrupt gzip data: {exc}") from exc
    return data.decode("utf-8")


def scan_objects(text: str) -> list[str]:
    """Top-level JSON objects of a text, tracking strings and escapes."""
    out: list[str] = []
    depth = 0
    start = -1
    in_string = False
    skip_until = -1
    for m in _STRUCTURAL.finditer(text):
        i = m.start()
        if i < skip_until:
            continue
        ch = m.group()
        if in_string:
            if ch == "\\":
                skip_until = i + 2
            elif ch == '"':
                in_string = False
            continue
        if ch == '"':
            in_string = True
        elif ch == "{":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "}":
            depth -= 1
            if depth == 0:
                out.append(text[start : i + 1])
            elif depth < 0:
                raise ValueError("unbalanced '}' in raw file")
    if depth != 0 or in_string:
        raise ValueError("raw file ends inside a JSON value")
    return out


def split_envelope_text(text: str) -> list[str]:
    """Envelope texts of one raw file, in file order."""
    body = text.strip()
    if not body:
        return []
    if body.startswith(ANCHOR):
        starts = [m.start() for m in re.finditer(re.escape(ANCHOR), body)]
        pieces = [body[a:b].rstrip() for a, b in zip(starts, starts[1:] + [len(body)])]
        if all(p.endswith("}") for p in pieces):
            return pieces
    return scan_objects(body)


def _relative(path: str, base: str | None) -> str:
    if not base:
        return path
    p = re.sub(r"^file:/+", "/", path)
    b = re.sub(r"^file:/+", "/", base).rstrip("/") + "/"
    return p[len(b) :] if p.startswith(b) else path


def _splitter(base: str | None, landed: bool = False):
    def split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            files, positions, texts, stamps = [], [], [], []
            times = batch["modificationTime"] if landed else [None] * len(batch)
            for path, content, stamp in zip(batch["path"], batch["content"], times):
                try:
                    pieces = split_envelope_text(decode_raw(bytes(content)))
                except (ValueError, UnicodeDecodeError) as exc:
                    raise ValueError(f"cannot decode raw file {path}: {exc}") from exc
                rel = _relative(path, base)
                for i, piece in enumerate(pieces):
                    files.append(rel)
                    positions.append(i)
                    texts.append(piece)
                    stamps.append(stamp)
            out = pd.DataFrame({"source_file": files, "position": pd.Series(positions, dtype="int32"), "envelope": texts})
            if landed:
                out["landed_at"] = pd.Series(stamps, dtype="datetime64[ns]")
            yield out

    return split_batches


def landing_folders(spark: SparkSession, root: str, prefixes: Iterable[str] | None = None) -> list[str]:
    """Existing folders under root for landing prefixes yyyy/MM/dd[/HH], in both layouts."""
    root = root.rstrip("/")
    if prefixes is None:
        return [root]
    out = []
    for prefix in prefixes:
        parts = [p for p in re.split(r"[/-]", prefix.strip("/")) if p]
        kv = "/".join(f"{k}={v}" for k, v in zip(["year", "month", "day", "hour"], parts))
        out += [folder for folder in (f"{root}/{'/'.join(parts)}", f"{root}/{kv}") if path_exists(spark, folder)]
    return out


def raw_files(spark: SparkSession, folders: list[str], stream: bool = False, **stream_options) -> DataFrame:
    """One row per raw file (path, content) below the folders, any extension."""
    prepare(spark)
    reader = (spark.readStream if stream else spark.read).format("binaryFile").option("recursiveFileLookup", "true")
    for k, v in stream_options.items():
        reader = reader.option(k, v)
    if stream:
        return reader.load(folders[0])
    if not folders:
        return spark.createDataFrame([], "path string, content binary")
    return reader.load(folders).select("path", "content")


def raw_file_names(spark: SparkSession, root: str, prefixes: Iterable[str] | None = None, base: str | None = None) -> DataFrame:
    """source_file of every raw file that `scan_raw_logs` reads with the same arguments; none is opened."""
    relative = F.udf(lambda path: _relative(path, base if base is not None else root))
    return raw_files(spark, landing_folders(spark, root, prefixes)).select(relative("path").alias("source_file"))


def split_concatenated_envelopes(files: DataFrame, base: str | None = None, landed: bool = False) -> DataFrame:
    """(source_file, position, envelope): one row per envelope object of each file.

    With landed, files also needs modificationTime, which comes out as landed_at.
    """
    if landed:
        return files.select("path", "modificationTime", "content").mapInPandas(_splitter(base, True), LANDED_SPLIT_SCHEMA)
    return files.select("path", "content").mapInPandas(_splitter(base), SPLIT_SCHEMA)


def parse_envelope_text(split: DataFrame) -> DataFrame:
    """Envelope text to typed envelope columns; an envelope that does not parse fails the job."""
    extra = [c for c in split.columns if c not in ("source_file", "position", "envelope")]
    parsed = split.select(
        "source_file", "position", *extra, F.from_json("envelope", ENVELOPE_SCHEMA, {"mode": "FAILFAST"}).alias("_e")
    )
    return parsed.select("source_file", F.col("position").alias("envelope_index"), *extra, "_e.*")


def scan_raw_logs(spark: SparkSession, root: str, prefixes: Iterable[str] | None = None, base: str | None = None) -> DataFrame:
    """Typed envelope rows of every raw file below root (or below the given
    day/hour prefixes), with source_file relative to base (default: root)."""
    files = raw_files(spark, landing_folders(spark, root, prefixes))
    return parse_envelope_text(split_concatenated_envelopes(files, base if base is not None else root))


def day_prefixes(days: Iterable[int]) -> list[str]:
    """yyyyMMdd day keys to yyyy/MM/dd prefixes."""
    out = []
    for d in days:
        s = f"{int(d):08d}"
        out.append(f"{s[:4]}/{s[4:6]}/{s[6:]}")
    return out
