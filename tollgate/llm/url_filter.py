"""URL allow and block lists as a bit-parallel wildcard automaton.

All rules are packed into one row of 64-bit words, one bit per place in a
pattern.  Reading a character is a shift, an AND with that character's mask and
an OR with the wildcards that stay where they are, so every rule advances at
once, and a task does this for a whole batch of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.llm.texts import batches

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of a path: `example.com/en/`."""

    prefix: str
    verdict: str  # allow or block

    @property
    def glob(self) -> str:
        return f"*.{self.prefix}**"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The ASCII-lower-cased host and the path of a URL; both empty if it is NULL or has no `://`."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class GlobAutomaton:
    """Simulates many anchored globs at once: `*` is any run without a slash, `**` any run at all.

    Later patterns win over earlier ones.
    """

    def __init__(self, globs: Sequence[str]):
        places: list[tuple[int | None, str]] = []  # the byte that leads to a place, and the wildcard that stays there
        starts, ends = [], []
        for glob in globs:
            starts.append(len(places))
            places.append((None, ""))
            for byte in glob.encode("utf-8"):
                if byte == ord("*"):
                    places[-1] = (places[-1][0], places[-1][1] + "*")
                else:
                    places.append((byte, ""))
            ends.append(len(places) - 1)
        self.ends = np.array(ends, dtype=np.int64)
        self.width = len(places) // 64 + 1
        self.start, self.final = self._mask(starts), self._mask(ends)
        self.enter = np.stack([self._mask([i for i, (byte, _) in enumerate(places) if byte == c]) for c in range(256)])
        within, anywhere = self._mask([i for i, (_, stay) in enumerate(places) if stay == "*"]), self._mask([i for i, (_, stay) in enumerate(places) if len(stay) > 1])
        self.stay = np.tile(within | anywhere, (256, 1))
        self.stay[ord("/")] = anywhere

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.width, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def match(self, texts: list[bytes]) -> np.ndarray:
        """The number of the last pattern that matches each text, or -1."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        firsts = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")  # texts longer than each position
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(running):
            read, now = data[firsts[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[read]) | (now & self.stay[read])
        found = np.full(len(texts), -1, dtype=np.int64)
        for word in range(self.width):  # the highest bit of the last word with any is the last pattern
            hit = state[:, word] & self.final[word]
            high, low = (hit >> np.uint64(32)).astype(np.float64), (hit & np.uint64(0xFFFFFFFF)).astype(np.float64)
            bit = np.where(high > 0, 31 + np.frexp(high)[1], np.frexp(low)[1] - 1)
            found = np.where(hit > 0, np.searchsorted(self.ends, 64 * word + bit), found)
        out = np.empty_like(found)
        out[order] = found
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", keep: Sequence[str] = (), default: str = "allow") -> DataFrame:
    """The columns `keep`, then host, path, rule and verdict for every row.

    The longest fitting rule decides, and of equally long ones a blocking rule.
    Without a fitting rule, `rule` is NULL and `default` the verdict.  NULL
    URLs and those without a host fit no rule.
    """
    ranked = sorted(rules, key=lambda r: (len(r.prefix), r.verdict == "block", r.prefix))

    def judged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([r.glob for r in ranked])
        names, verdicts = [*(r.prefix for r in ranked), None], [*(r.verdict for r in ranked), default]
        for batch in batches(rows, 10_000):
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            found = automaton.match([f".{h}{p}".encode() for h, p in zip(hosts, paths, strict=True)])
            columns = [pa.array([names[i] for i in found], pa.string()), pa.array([verdicts[i] for i in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "rule", "verdict"])

    host, path = host_and_path(url)
    given = pages.select(*keep, host.alias("host"), path.alias("path"))
    return given.mapInArrow(judged, T.StructType([*given.schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]))
